-- include sources/answer_rows
,
systems AS (SELECT DISTINCT system_name FROM result_lines),
pairs AS (
    SELECT a.system_name AS system_a, b.system_name AS system_b
    FROM systems a JOIN systems b ON a.system_name < b.system_name
),
paired AS (
    SELECT system_a, system_b, run_id, query_no, row_no, a.cells AS wanted, b.cells AS got
    FROM (FROM answer_rows JOIN pairs ON system_name = system_a) a
    FULL JOIN (FROM answer_rows JOIN pairs ON system_name = system_b) b
        USING (system_a, system_b, run_id, query_no, row_no)
),
cells AS (
    SELECT * EXCLUDE (wanted, got), generate_subscripts(wanted, 1)::INT AS col_no,
           unnest(wanted) AS expected, unnest(got) AS actual
    FROM paired
    WHERE len(wanted) = len(got)
),
valued AS (
    SELECT cells.*, token, list_transform([expected, actual], lambda cell: CASE
               WHEN NOT regexp_full_match(cell, ' *-?[0-9]{1,18}(\.[0-9]+)?') THEN NULL
               WHEN token IN ('cnt', 'int') THEN cell::DECIMAL(34, 15)
               WHEN token IN ('num', 'sum', 'rat', 'avg') THEN cell::DECIMAL(21, 2)
           END) AS v,
           abs(v[1] - v[2]) AS gap
    FROM cells LEFT JOIN named_lists ON list_name = 'classes_' || query_no AND pos = col_no
),
findings AS (
    SELECT * EXCLUDE (token, v, gap), gap::DOUBLE AS difference,
           100 * gap::DOUBLE / nullif(abs(v[1]), 0)::DOUBLE AS percent,
           CASE WHEN coalesce(token, '') NOT IN ('str', 'cnt', 'int', 'num', 'sum', 'rat', 'avg')
                    THEN 'unknown_class'
                WHEN gap = 0 OR expected = actual THEN NULL
                WHEN token = 'sum' AND gap <= 100 OR token = 'rat' AND gap <= 1
                    OR token = 'avg' AND gap * 100 <= abs(v[1]) THEN 'tolerated'
                ELSE 'mismatch' END AS verdict
    FROM valued
    WHERE verdict IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (wanted, got), 0 AS col_no,
           CASE WHEN wanted IS NULL OR got IS NULL THEN 'row_missing' ELSE 'column_count' END
               AS verdict
    FROM paired
    WHERE len(wanted) IS DISTINCT FROM len(got)
)
