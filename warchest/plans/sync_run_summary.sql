with ev as (select distinct on (seq) * from transfer_events),
term as (
  select * from (
    select e.*, row_number() over (partition by run_id, name order by ts desc, seq desc) as rn
    from ev e where name is not null and kind in ('downloaded', 'skipped', 'failed')) z
  where rn = 1
)
, parts as (
  select run_id,
    case when kind = 'downloaded' then 'uploaded' when kind = 'skipped' then 'skipped'
         when status = 404 then 'source_missing' else 'failed' end as bucket
  from term
  union all
  select run_id, 'failed' from ev where kind = 'stream_failed')
select run_id,
  count(*) filter (where bucket = 'uploaded') as uploaded,
  count(*) filter (where bucket = 'skipped') as skipped,
  count(*) filter (where bucket = 'source_missing') as source_missing,
  count(*) filter (where bucket = 'failed') as failed
from parts group by run_id
