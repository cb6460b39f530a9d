-- include generation/scale_and_powers
,
-- The warehouse's own orders, followed by those of 150 refresh sets.
drawn_orders AS (
    SELECT n AS i, n - 150 * s AS k, (15 * s + 99) // 100 AS set_size,
           32 * (n // 8) + n % 8 AS base_key,
           1 + floor(1434868289 * x % m / m * 7)::BIGINT AS line_count,
           DATE '1992-01-01' + floor(1066728069 * x % m / m * 2406)::INT AS ordered,
           1 + floor(851767375 * x % m / m * (15 * s))::BIGINT AS drawn,
           CASE WHEN drawn = 15 * s THEN drawn - 1 WHEN drawn % 3 = 0 THEN drawn + 1 ELSE drawn END
               AS customer
    FROM powers, sizes
    WHERE n <= 150 * (s + (15 * s + 99) // 100)
),
drawn_lines AS (
    SELECT drawn_orders.*, (n - 1) % 7 + 1 AS j,
           1 + floor(1808217256 * x % m / m * (20 * s))::BIGINT AS part,
           1 + floor(209208115 * x % m / m * 50)::BIGINT AS quantity,
           ordered + (1 + floor(1769349045 * x % m / m * 121)::BIGINT)::INT AS shipped,
           shipped + (1 + floor(373135028 * x % m / m * 30)::BIGINT)::INT AS received
    FROM powers JOIN drawn_orders ON i = (n - 1) // 7 + 1, sizes
    WHERE (n - 1) % 7 < line_count
)
