with cur as (select * from (select c.*, row_number() over (partition by id order by fetched_at desc) rn from collections c) z where rn = 1)
select id, account, name, state, deleted from cur
