WITH
-- include sources/answer_rows
SELECT *, CASE WHEN regexp_full_match(cell, ' *-?[0-9]{1,18}(\.[0-9]+)?') THEN cell::DOUBLE END
              AS number
FROM (
    SELECT run_id, system_name, query_no, row_no,
           generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS cell
    FROM answer_rows
)
