with ev as (select distinct on (seq) * from transfer_events),
term as (
  select * from ev where name is not null and kind in ('downloaded', 'skipped', 'failed')
  qualify row_number() over (partition by run_id, name order by ts desc, seq desc) = 1
),
uploads as (
  select substr(location, length('s3://archive-copy.example/') + 1) as key, run_id, ts, received
  from term where kind = 'downloaded' and starts_with(location, 's3://archive-copy.example/')
  qualify row_number() over (partition by key order by ts desc, seq desc) = 1
)
select u.key, run_id, timezone('UTC', ts) as uploaded_at, received, content_length,
  case when o.key is null then 'missing'
    when lookup_error is not null or received is null or content_length is null then 'unknown'
    when content_length <> received then 'wrong_length'
    else 'held' end as state
from uploads u left join bucket_objects o on o.key = u.key
