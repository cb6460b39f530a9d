answer_rows AS (
    SELECT run_id, system_name, query_no,
           row_number() OVER (PARTITION BY run_id, system_name, query_no ORDER BY line_no) - 1
               AS row_no,
           CASE WHEN rtrim(line, '|') = '' THEN [] ELSE list_transform(
               string_split(rtrim(line, '|'), '|'),
               lambda cell: regexp_replace(cell, '[ \t\n\v\f\r]+$', '')
           ) END AS cells
    FROM result_lines
    WHERE line != ''
    QUALIFY row_no > 0
)
