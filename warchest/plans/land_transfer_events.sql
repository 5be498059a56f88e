with ev as (select distinct on (seq) * from transfer_events)
select seq, timezone('UTC', ts) as ts, run_id, name, kind,
  case
    when kind is null or kind not in ('progress', 'downloaded', 'skipped', 'failed', 'stream_failed') then 'bad_kind'
    when name is null and kind <> 'stream_failed' then 'missing_name'
    when received < 0 or total < 0 then 'negative_bytes'
    when kind = 'downloaded' and verified is null then 'missing_verified'
  end is null as valid,
  case
    when kind is null or kind not in ('progress', 'downloaded', 'skipped', 'failed', 'stream_failed') then 'bad_kind'
    when name is null and kind <> 'stream_failed' then 'missing_name'
    when received < 0 or total < 0 then 'negative_bytes'
    when kind = 'downloaded' and verified is null then 'missing_verified'
  end as reason
from ev
