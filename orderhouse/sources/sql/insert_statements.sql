-- include sources/table_layouts
,
openings AS (
    SELECT substr(table_name, 4) AS table_name,
           upper('insert into ' || substr(table_name, 4) || ' ('
               || string_agg(column_name, ', ' ORDER BY ordinal_position)
               || ') values (') AS opening
    FROM information_schema.columns
    WHERE starts_with(table_name, 'wh_')
    GROUP BY columns.table_name
),
tokenized AS (
    SELECT *, regexp_replace(line, '\r$', '') AS statement,
           regexp_extract_all(statement[len(opening) + 1:-3], $$'(?:[^']|'')*'|[^', ]+$$) AS tokens,
           list_transform(tokens, lambda token: CASE
               WHEN starts_with(token, $$'$$) THEN replace(token[2:-2], $$''$$, $$'$$)
               WHEN token != 'NULL' THEN token
           END) AS f
    FROM layouts
    JOIN openings USING (table_name)
    JOIN landing_lines ON starts_with(file_name, 'dump/' || layouts.table_name || '.tbl')
    WHERE statement != '' AND NOT starts_with(statement, '--')
),
insert_statements AS (
    SELECT *, len(f) = len(types)
           AND statement = opening || array_to_string(tokens, ', ') || ');'
           AND list_bool_and(list_transform(f, lambda field, place: CASE
               WHEN field IS NULL THEN NOT list_contains(key_places, place)
               ELSE starts_with(tokens[place], $$'$$) = (types[place] IN ('t', 'd')) AND
-- include sources/field_fits
           END)) AS good
    FROM tokenized
)
