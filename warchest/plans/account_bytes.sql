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
firsts as (
  select * from (
    select v.*, row_number() over (partition by page_collection_id, filename
                                   order by fetched_at, page, pos, page_url) as rn,
           count(*) over (partition by page_collection_id, filename) as seen_times
    from valid v) z
  where rn = 1
),
cur as (select * from (select a.*, row_number() over (partition by id order by fetched_at desc) rn from accounts a) z where rn = 1)
, cc as (select * from (select c.*, row_number() over (partition by id order by fetched_at desc) rn2 from collections c) z where rn2 = 1),
listed as (select account, count(*) as n, sum(cast(size as decimal(38,0))) as b from firsts where filetype = 'warc' group by account),
rep as (select account, sum(cast(total_warc_bytes as decimal(38,0))) as r from cc where total_warc_bytes >= 0 group by account)
select cur.id as account_id, coalesce(l.n, 0) as listed_files, coalesce(l.b, 0) as listed_bytes, coalesce(rep.r, 0) as reported_bytes
from cur left join listed l on l.account = cur.id left join rep on rep.account = cur.id
