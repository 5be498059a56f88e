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
    select v.*, row_number() over (partition by page_collection_id, filename
                                   order by fetched_at, page, pos, page_url) as rn
    from valid v where filetype = 'warc') z
  where rn = 1
),
j as (
  select x.page_collection_id, x.filename, x.size, x.sha1,
    list_filter(x.locations, lambda l: starts_with(l, 'https://warcs.archive.example/webdatafile/'))[1] as source_url,
    d.name as done_name, d.length as done_length, d.sha1 as done_sha1,
    p.name as part, p.length as part_length, p.sha1 as part_sha1,
    list_filter(string_split(x.filename, '/'), lambda piece, i: piece <> '' and not (piece = '.' and i > 1)) as kept
  from xfer x
  left join landed_files d on d.name = x.filename and not ends_with(d.name, '.part')
  left join landed_files p on p.name = x.filename || '.part'
),
decided as (
  select page_collection_id, filename, source_url,
    filename <> '' and not starts_with(filename, '/') and len(kept) = 1 and kept[1] not in ('.', '..') as safe,
    case
      when not (filename <> '' and not starts_with(filename, '/') and len(kept) = 1 and kept[1] not in ('.', '..'))
        then 'failed'
      when source_url is null then 'failed'
      when done_name is not null and (case when sha1 is not null then coalesce(done_sha1 = sha1, false)
                                           else coalesce(done_length = size, false) end) then 'skip'
      when part is null then 'fresh'
      when part_length > size then 'restart'
      when part_length = size and (sha1 is null or sha1 = part_sha1) then 'done'
      when part_length = size then 'stuck'
      when part_length = 0 then 'fresh'
      else 'resume' end as action,
    part_length
  from j
)
select page_collection_id as collection_id, filename, source_url, action,
  case when not safe then 'unsafe_name' when source_url is null then 'no_primary_location' end as reason,
  case when action in ('failed', 'skip') then null
       when action in ('resume', 'done', 'stuck') then part_length
       else 0 end as "offset"
from decided
