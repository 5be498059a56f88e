with cur as (select * from (select c.*, row_number() over (partition by id order by fetched_at desc) rn from collections c) z where rn = 1)
select coalesce(sum(cast(total_warc_bytes as decimal(20,0))) filter (where total_warc_bytes >= 0), 0) as total_bytes,
  count(*) filter (where total_warc_bytes >= 0) as collections,
  count(*) filter (where total_warc_bytes is null or total_warc_bytes < 0) as excluded
from cur
