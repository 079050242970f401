-- The lines of the deliveries whose header names both columns.
SELECT * FROM parsed_lines WHERE has_columns
