-- One letter per column: b bigint, i int, m money, d date, t text. Then the key's positions.
layouts (table_name, types, key_places) AS (
    VALUES ('region', 'btt', [1]), ('nation', 'btbt', [1]), ('supplier', 'bttbtmt', [1]),
           ('part', 'bttttitmt', [1]), ('partsupp', 'bbimt', [1, 2]),
           ('customer', 'bttbtmtt', [1]), ('orders', 'bbtmdttit', [1]),
           ('lineitem', 'bbbimmmmttdddttt', [1, 4])
)
