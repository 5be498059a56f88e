with cur as (select * from (select c.*, row_number() over (partition by id order by fetched_at desc) rn from collections c) z where rn = 1)
, entries as (select id, unnest(map_keys(metadata)) as key, unnest(map_values(metadata)) as vals from cur where metadata is not null)
select id as collection_id, key, v.id as value_id, v.value as value from (select id, key, unnest(vals) as v from entries)
