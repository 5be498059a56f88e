select cast(collection_id as bigint) as collection_id, count(distinct filename) as files
from inventory_rows
where filename is not null and filename <> '' and regexp_full_match(collection_id, '\+?[0-9]+')
  and try_cast(collection_id as bigint) is not null
group by 1
