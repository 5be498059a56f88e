with ev as (select distinct on (seq) * from transfer_events),
term as (
  select * from (
    select e.*, row_number() over (partition by run_id, name order by ts desc, seq desc) as rn
    from ev e where name is not null and kind in ('downloaded', 'skipped', 'failed')) z
  where rn = 1
)
select run_id, name, kind, timezone('UTC', ts) as ts, seq, received, verified, location, error_kind, status from term
