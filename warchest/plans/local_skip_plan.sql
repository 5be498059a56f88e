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
),
xfer as (
  select * from (
    select v.*, row_number() over (partition by filename order by fetched_at, page, pos, page_url) as rn
    from valid v where filetype = 'warc') z
  where rn = 1
)
select x.filename, x.size, l.length as landed_length,
  case when l.name is null then false
       when x.sha1 is not null then coalesce(l.sha1 = x.sha1, false)
       else coalesce(l.length = x.size, false) end as skip
from xfer x left join landed_files l on l.name = x.filename and not ends_with(l.name, '.part')
