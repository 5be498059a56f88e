with cached as (select distinct collection_id as cid_text, filename from inventory_rows where filename is not null and filename <> '' and regexp_matches(collection_id, '^[0-9]+$'))
, totals as (
  select collection_id, arg_max(count, [ -page, epoch_us(fetched_at) ]) as total from listing_pages group by collection_id),
ids as (select distinct id from collections),
counts as (select cid_text, count(*) as cached from cached group by cid_text),
plan as (
  select t.collection_id, t.total, coalesce(c.cached, 0) as cached
  from totals t join ids on ids.id = t.collection_id
  left join counts c on c.cid_text = cast(t.collection_id as varchar))
select collection_id, total, cached,
  case when total > 0 and cached = total then 'skip' when cached > total then 'shrunk'
       when cached = 0 then 'first' else 'delta' end as decision,
  greatest(total - cached, 0) as expected_new
from plan
