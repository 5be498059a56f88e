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
),
audited as (
  select t.*, 'warcs/' || t.filename as dest_key,
    case
      when not ok then 'skipped'
      when o.key is null and t.store_at < timestamp '2022-01-01 00:00:00' then 'skipped'
      when o.key is null then 'not_found'
      when o.lookup_error is not null then 'errored'
      when t.store_at < timestamp '2022-01-01 00:00:00' then 'expired'
      when o.metadata['sha1'] is not null and o.metadata['sha1'] = coalesce(t.sha1, '') then 'matched_sha1'
      when o.metadata['sha1'] is not null then 'unmatched'
      when cast(case when o.content_length >= 0 then o.content_length else 0 end as decimal(20,0)) = t.size then 'matched_size'
      else 'unmatched'
    end as outcome,
    case
      when not ok then t.reason
      when o.key is null and t.store_at < timestamp '2022-01-01 00:00:00' then 'not_found_expired'
      when o.key is null or o.lookup_error is not null or t.store_at < timestamp '2022-01-01 00:00:00' then null
      when o.metadata['sha1'] is not null and o.metadata['sha1'] = coalesce(t.sha1, '') then null
      when o.metadata['sha1'] is not null then 'sha1_differs'
      when cast(case when o.content_length >= 0 then o.content_length else 0 end as decimal(20,0)) = t.size then null
      else 'size_differs'
    end as audit_reason,
    o.storage_class as storage_class
  from typed t left join bucket_objects o on o.key = 'warcs/' || t.filename and t.ok
)
select collection_id, filename, dest_key, size, store_at as store_time, outcome,
  audit_reason as reason, outcome in ('not_found', 'unmatched') as queued
from audited
