WITH
-- include plans/joined_tables
, periods AS (
    SELECT (DATE '1993-01-01' + to_months(n::INT))::DATE AS period_start
    FROM range(58) AS offsets (n)
),
leaders AS (
    SELECT period_start, l_suppkey, sum(net) AS total_revenue
    FROM lines
    JOIN periods ON l_shipdate >= period_start AND l_shipdate < period_start + INTERVAL 3 MONTH
    GROUP BY period_start, l_suppkey
    QUALIFY total_revenue = max(total_revenue) OVER (PARTITION BY period_start)
)
SELECT period_start, s_suppkey, s_name, total_revenue
FROM leaders JOIN wh_supplier ON s_suppkey = l_suppkey
