with cur as (select * from (select a.*, row_number() over (partition by id order by fetched_at desc) rn from accounts a) z where rn = 1)
select id, organization_name from cur order by id limit 3
