-- include sources/table_layouts
,
delimited_lines AS (
    SELECT *, string_split(line, '|') AS f,
           len(f) - len(types) IN (0, 1) AND list_bool_and(list_transform(
               f[:len(types)], lambda field, place:
-- include sources/field_fits
           )) AS good
    FROM landing_lines
    JOIN (FROM layouts UNION ALL VALUES ('delete', 'b', [1]))
        ON table_name = regexp_extract(file_name, '^(?:bulk|refresh)/([a-z]+)\.(?:tbl|u)', 1)
)
