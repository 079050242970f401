-- The non-empty lines of all deliveries, and whether their header, line 1, names both columns.
WITH lines AS (
    SELECT file_id, file_name, delivered_at, unnest(texts) AS line,
           generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, list_filter(string_split(replace(csv_text, e'\r\n', e'\n'), e'\n'),
                                lambda text: text != '') AS texts
          FROM path_files)
), records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
        lambda field: nullif(IF(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
    ) AS fields
    FROM lines
), headers AS (
    SELECT file_id, list_transform(fields, lambda field: lower(field)) AS names
    FROM records WHERE line_no = 1
)
SELECT file_id, file_name, delivered_at, line_no,
       list_has_all(names, ['user_pathr', 'timeline']) AS has_columns,
       fields[list_position(names, 'user_pathr')] AS user_pathr,
       fields[list_position(names, 'timeline')] AS timeline
FROM records JOIN headers USING (file_id)
