with valid as (
  select * from bucket_objects
  where key is not null and key <> '' and lookup_error is null
    and content_length is not null and content_length >= 0
),
daily as (
  select cast(last_modified as date) as day, storage_class,
    count(*) as objects, sum(content_length) as bytes
  from valid
  group by 1, 2
)
select day, storage_class, objects, bytes,
  sum(bytes) over (partition by storage_class order by day nulls first
                   rows between unbounded preceding and current row) as stored_bytes
from daily
