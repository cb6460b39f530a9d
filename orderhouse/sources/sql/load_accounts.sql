SELECT table_name, count(good) AS lines_read,
       count(*) FILTER (NOT good) AS rejected,
       count(*) FILTER (good AND turn > 1) AS repeated,
       count(*) FILTER (good AND turn = 1) AS row_count,
       coalesce(sum(len(comment)) FILTER (good AND turn = 1), 0)::BIGINT AS comment_chars
FROM layouts
LEFT JOIN (
    SELECT table_name, good, f[len(types)] AS comment,
           row_number() OVER (
               PARTITION BY table_name, good, try_cast(list_select(f, key_places) AS BIGINT[])
               ORDER BY file_name, line_no
           ) AS turn
    FROM delivered
) USING (table_name)
GROUP BY ALL
