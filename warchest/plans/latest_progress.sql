with ev as (select distinct on (seq) * from transfer_events)
, prog as (
  select * from (select e.*, row_number() over (partition by run_id, name order by ts desc, seq desc) rn
                 from ev e where kind = 'progress' ) z where rn = 1),
fin as (select distinct run_id, name from ev where kind in ('downloaded', 'skipped', 'failed'))
select p.run_id, p.name, timezone('UTC', p.ts) as ts, p.received, p.total,
  case when p.total = 0 then 100.0 when p.total is null or p.received is null then null
       else p.received * 100.0 / p.total end as percent,
  f.run_id is not null as finished
from prog p left join fin f on f.run_id = p.run_id and f.name is not distinct from p.name
