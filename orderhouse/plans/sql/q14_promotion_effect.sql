WITH
-- include plans/joined_tables
SELECT 100 * coalesce(sum(net) FILTER (starts_with(p_type, 'PROMO')), 0)::DOUBLE
           / nullif(sum(net), 0)::DOUBLE AS promo_revenue
FROM lines JOIN wh_part ON p_partkey = l_partkey
WHERE l_shipdate BETWEEN DATE '1995-09-01' AND DATE '1995-09-30'
