select filename, 'warcs/' || filename as dest_key, 's3://warc-archive/warcs/' || filename as location
from inventory_rows where filename is not null and filename <> ''
