select key, content_length, metadata['sha1'] as sha1,
  case when key is null or key = '' then 'missing_key' when lookup_error is not null then 'lookup_error'
       when content_length is null then 'missing_length' when content_length < 0 then 'negative_length' end is null as valid,
  case when key is null or key = '' then 'missing_key' when lookup_error is not null then 'lookup_error'
       when content_length is null then 'missing_length' when content_length < 0 then 'negative_length' end as reason
from bucket_objects
