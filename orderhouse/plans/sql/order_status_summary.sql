WITH totals AS (
    SELECT o_orderstatus, count(*) AS order_count, count(o_totalprice) AS priced,
           (sum(o_totalprice) * 100)::HUGEINT AS cents
    FROM wh_orders
    GROUP BY ALL
)
SELECT o_orderstatus, order_count,
       ((sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)))::BIGINT * 0.01)::DECIMAL(15, 2)
           AS avg_price
FROM totals
