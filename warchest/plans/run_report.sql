with ev as (select distinct on (seq) * from transfer_events),
term as (
  select * from (
    select e.*, row_number() over (partition by run_id, name order by ts desc, seq desc) as rn
    from ev e where name is not null and kind in ('downloaded', 'skipped', 'failed')) z
  where rn = 1
)
, runs as (
  select run_id, timezone('UTC', min(ts)) as started, timezone('UTC', max(ts)) as ended, count(distinct name) as files,
         count(*) filter (where kind = 'stream_failed') as stream_failures
  from ev group by run_id),
bytes as (select run_id, sum(cast(received as decimal(38,0))) filter (where kind = 'downloaded') as b from term group by run_id),
named as (select distinct run_id, name from ev where name is not null),
unfinished as (
  select n.run_id, count(*) as u from named n left join term t on t.run_id = n.run_id and t.name = n.name
  where t.name is null group by n.run_id)
select r.run_id, r.started, r.ended, r.files, coalesce(b.b, 0) as bytes_downloaded, coalesce(u.u, 0) as unfinished,
  r.stream_failures
from runs r left join bytes b using (run_id) left join unfinished u using (run_id)
