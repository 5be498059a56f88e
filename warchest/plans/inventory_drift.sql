with pages as (select distinct on (page_url, fetched_at) * from listing_pages),
files as (
  select page_url, fetched_at, page, collection_id as page_collection_id,
         cast(generate_subscripts(files, 1) - 1 as integer) as pos, unnest(files) as f
  from pages
),
rows as (
  select page_url, fetched_at, page, page_collection_id, pos,
         f.filename as filename, f.filetype as filetype, f.checksums.sha1 as sha1, f.checksums.md5 as md5,
         f.account as account, f.size as size, f.collection as collection, f.crawl as crawl,
         f.crawl_time as crawl_time, f.crawl_start as crawl_start, f.store_time as store_time,
         f.locations as locations, f.checksums as checksums
  from files
),
valid as (
  select * from rows
  where filename is not null and filetype is not null and checksums is not null and account is not null
    and size is not null and collection is not null and store_time is not null and locations is not null
    and account >= 0 and size >= 0 and collection >= 0
)
, listed as (select distinct page_collection_id as collection_id, filename from valid where filetype = 'warc'),
cached as (select distinct cast(collection_id as bigint) as collection_id, filename from inventory_rows
           where filename is not null and filename <> '' and regexp_full_match(collection_id, '\+?[0-9]+')
  and try_cast(collection_id as bigint) is not null)
select coalesce(l.collection_id, c.collection_id) as collection_id, coalesce(l.filename, c.filename) as filename,
  case when c.filename is null then 'added' else 'removed' end as change
from listed l full outer join cached c on l.collection_id = c.collection_id and l.filename = c.filename
where l.filename is null or c.filename is null
