WITH
-- include plans/late_arrivals
SELECT l_shipmode,
       count(*) FILTER (is_high) AS high_line_count,
       count(*) FILTER (NOT is_high) AS low_line_count
FROM late_arrivals
GROUP BY ALL
ORDER BY l_shipmode
