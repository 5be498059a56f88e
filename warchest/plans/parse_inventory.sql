with parsed as (
  select i.*,
    case
      when filename is null or filename = '' or size_bytes is null or size_bytes = '' then 'missing_field'
      when not regexp_matches(size_bytes, '^\+?[0-9]+$') then 'bad_size'
      when length(coalesce(nullif(regexp_replace(size_bytes, '^\+?0*', ''), ''), '0')) > 20 then 'bad_size'
      when cast(coalesce(nullif(regexp_replace(size_bytes, '^\+?0*', ''), ''), '0') as hugeint)
           > cast('18446744073709551615' as hugeint) then 'bad_size'
      when not regexp_matches(store_time,
           '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
           or try_cast(store_time as timestamptz) is null then 'bad_store_time'
    end as reason
  from inventory_rows i
),
typed as (
  select p.*, reason is null as ok,
    case when reason is null then cast(coalesce(nullif(regexp_replace(size_bytes, '^\+?0*', ''), ''), '0') as decimal(20,0)) end as size,
    case when reason is null then timezone('UTC', try_cast(store_time as timestamptz)) end as store_at
  from parsed p
)
, checked as (select p.*, reason is null as ok from parsed p)
select collection_id, filename,
  case when ok then cast(coalesce(nullif(regexp_replace(size_bytes, '^\+?0*', ''), ''), '0') as decimal(20,0)) end as size,
  case when ok then timezone('UTC', try_cast(store_time as timestamptz)) end as store_time,
  ok, reason
from checked
