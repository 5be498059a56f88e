with listed as (
  select fetched_at, page, page_url, generate_subscripts(files, 1) as pos, unnest(files) as f
  from (select distinct on (page_url, fetched_at) * from listing_pages)
),
files as (
  select f.filename as filename, arg_min(struct_pack(size := f.size, sha1 := f.checksums.sha1),
                                         struct_pack(a := fetched_at, b := page, c := pos, d := page_url)) as v
  from listed
  where f.filetype = 'warc' and f.filename is not null and f.checksums is not null and f.account >= 0
    and f.size >= 0 and f.collection >= 0 and f.store_time is not null and f.locations is not null
  group by 1
),
last_outcomes as (
  select name, arg_max(kind, struct_pack(a := ts, b := seq)) as kind
  from transfer_events where kind in ('downloaded', 'skipped', 'failed') and name is not null group by 1
),
states as (
  select filename, v.size as size,
    filename in (select filename from inventory_rows where filename is not null) as in_inventory,
    case when o.key is null then 'missing'
         when o.lookup_error is not null then 'unknown'
         when case when v.sha1 is not null and o.metadata['sha1'] is not null then o.metadata['sha1'] = v.sha1
                   else coalesce(o.content_length, 0) = v.size end then 'held'
         else 'differs' end as bucket,
    case when l.name is null then 'missing'
         when case when v.sha1 is not null then coalesce(l.sha1 = v.sha1, false) else l.length = v.size end then 'held'
         else 'differs' end as local,
    t.kind as last_outcome
  from files
  left join bucket_objects o on o.key = 'warcs/' || filename
  left join landed_files l on l.name = filename and not l.name like '%.part'
  left join last_outcomes t on t.name = filename
)
select filename, size, in_inventory, bucket, local,
  cast(bucket = 'held' as integer) + cast(local = 'held' as integer) as copies, last_outcome
from states
