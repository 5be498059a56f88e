with ev as (select distinct on (seq) * from transfer_events),
term as (
  select run_id, kind, received from ev
  where name is not null and kind in ('downloaded', 'skipped', 'failed')
  qualify row_number() over (partition by run_id, name order by ts desc, seq desc) = 1
),
done as (select run_id, sum(received) as bytes from term where kind = 'downloaded' group by run_id),
span as (select run_id, min(ts) as started, max(ts) as ended from ev group by run_id)
select run_id, timezone('UTC', started) as started, timezone('UTC', ended) as ended,
  coalesce(bytes, 0)::decimal(38, 0) as bytes,
  case when started < ended
    then coalesce(bytes, 0)::double / ((epoch_us(ended) - epoch_us(started)) / 1e6) end as bytes_per_second
from span left join done using (run_id)
