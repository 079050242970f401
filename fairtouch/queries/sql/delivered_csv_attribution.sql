WITH records AS (
    SELECT file_id, has_columns,
           regexp_replace(coalesce(user_pathr, ''), '(=>)+$', '') AS path_text,
           regexp_replace(coalesce(timeline, ''), '(=>)+$', '') AS time_text
    FROM parsed_lines WHERE line_no > 1
), judged AS (
    SELECT *, CASE WHEN NOT has_columns THEN 'bad_header'
                   WHEN path_text = '' THEN 'no_path'
                   WHEN time_text = '' THEN 'no_timeline'
                   WHEN NOT regexp_full_match(time_text, '[0-9]{1,13}(=>[0-9]{1,13})*') THEN 'bad_time'
                   ELSE 'credited' END AS status
    FROM records
)
SELECT file_id, status, count(*) AS records,
       sum(IF(status = 'credited', len(string_split(path_text, '=>')), 0))::BIGINT AS touches
FROM judged
GROUP BY ALL
