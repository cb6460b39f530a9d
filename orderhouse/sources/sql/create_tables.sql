WITH definitions AS (
    SELECT substr(table_name, 4) AS name,
           string_agg(column_name || ' ' || CASE data_type
               WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type)
           END, ', ' ORDER BY ordinal_position) AS definition
    FROM information_schema.columns
    WHERE starts_with(table_name, 'wh_')
    GROUP BY table_name
)
SELECT name AS table_name, definition, row_count
FROM definitions JOIN (
-- include plans/table_row_counts
) ON name = lower(table_name)
