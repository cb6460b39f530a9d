WITH kept AS (
    SELECT DISTINCT set_no, kind, orderkey, CASE WHEN kind = 'line' THEN l_linenumber END
    FROM refresh_feed
    WHERE kind IN ('order', 'delete') OR kind = 'line' AND l_linenumber IS NOT NULL
),
ranked AS (
    SELECT set_no, kind, orderkey,
           dense_rank() OVER (side ORDER BY orderkey) - 1 AS place,
           count(DISTINCT orderkey) OVER side AS keys
    FROM kept
    WINDOW side AS (PARTITION BY set_no, kind = 'delete')
)
SELECT set_no, kind,
       (1 + place // CASE WHEN kind = 'delete' THEN keys // 4 + 1 ELSE (keys + 3) // 4 END)::INT
           AS segment,
       count(*) AS row_count, min(orderkey) AS first_key, max(orderkey) AS last_key
FROM ranked
GROUP BY 1, 2, 3
