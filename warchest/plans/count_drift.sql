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
, totals as (
  select collection_id, arg_max(count, [ -page, epoch_us(fetched_at) ]) as reported from listing_pages group by collection_id),
listed as (select page_collection_id as collection_id, count(distinct filename) as listed from valid group by 1)
select t.collection_id, t.reported, coalesce(l.listed, 0) as listed, t.reported - coalesce(l.listed, 0) as diff
from totals t left join listed l using (collection_id)
where t.reported <> coalesce(l.listed, 0)
