WITH records AS (
    SELECT set_no, record_id, kind, orderkey,
           CASE WHEN kind = 'order' THEN 0 ELSE l_linenumber END AS line_no,
           CASE WHEN kind = 'order' THEN o_totalprice ELSE l_extendedprice END AS price
    FROM refresh_feed
    WHERE kind IN ('order', 'line')
),
stored (kind, orderkey, line_no, known) AS (
    SELECT 'order', o_orderkey, 0, true FROM wh_orders
    UNION ALL SELECT 'line', l_orderkey, l_linenumber, true FROM wh_lineitem
),
judged AS (
    SELECT *, CASE WHEN line_no IS NULL THEN 'rejected' WHEN known THEN 'stored'
                   WHEN row_number() OVER turns = 1 THEN 'inserted' ELSE 'repeated' END AS outcome
    FROM records LEFT JOIN (SELECT DISTINCT * FROM stored) USING (kind, orderkey, line_no)
    WINDOW turns AS (PARTITION BY kind, orderkey, line_no ORDER BY set_no, record_id)
),
per_set AS (
    SELECT set_no, kind,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'stored') AS stored_already,
           count(*) FILTER (outcome = 'repeated') AS repeated,
           count(*) FILTER (outcome = 'rejected') AS rejected,
           sum(price) FILTER (outcome = 'inserted') AS amount
    FROM judged
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM stored WHERE stored.kind = per_set.kind)
          + (sum(inserted) OVER (PARTITION BY kind ORDER BY set_no))::BIGINT AS rows_after
FROM per_set
