WITH
-- include plans/joined_tables
SELECT r_name, count(*) AS supplier_count FROM sellers WHERE r_name IS NOT NULL GROUP BY ALL
