select response_id, name,
  case
    when status = 200 then 'restart'
    when status <> 206 then 'bad_status'
    when content_range is null then 'missing'
    when not starts_with(content_range, 'bytes ') then 'bad_format'
    when strpos(substr(content_range, 7), '/') = 0 then 'bad_format'
    when strpos(split_part(substr(content_range, 7), '/', 1), '-') = 0 then 'bad_format'
    when not regexp_matches(split_part(split_part(substr(content_range, 7), '/', 1), '-', 1), '^[0-9]+$')
      or length(ltrim(split_part(split_part(substr(content_range, 7), '/', 1), '-', 1), '0')) > 20 then 'bad_start'
    when not regexp_matches(substr(substr(content_range, 7), strpos(substr(content_range, 7), '/') + 1), '^[0-9]+$')
      or length(ltrim(substr(substr(content_range, 7), strpos(substr(content_range, 7), '/') + 1), '0')) > 20 then 'bad_total'
    when cast(split_part(split_part(substr(content_range, 7), '/', 1), '-', 1) as hugeint) <> expected_start then 'wrong_start'
    when cast(substr(substr(content_range, 7), strpos(substr(content_range, 7), '/') + 1) as hugeint) <> expected_total then 'wrong_total'
    else 'ok'
  end as result
from range_responses
