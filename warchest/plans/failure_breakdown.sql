with ev as (select distinct on (seq) * from transfer_events),
term as (
  select * from (
    select e.*, row_number() over (partition by run_id, name order by ts desc, seq desc) as rn
    from ev e where name is not null and kind in ('downloaded', 'skipped', 'failed')) z
  where rn = 1
)
select error_kind, status, count(*) as failures, count(distinct name) as files,
  (coalesce(status = 429 or status between 500 and 599, false) or coalesce(error_kind in ('timeout', 'connect'), false)) as retryable
from term where kind = 'failed' group by error_kind, status
