WITH
-- include audits/all_values
, limits AS (
    SELECT longest, unnest(string_split(names, ' ')) AS column_name
    FROM (
        VALUES (1, 'o_orderstatus l_returnflag l_linestatus'),
               (10, 'p_brand p_container c_mktsegment l_shipmode'),
               (15, 's_phone c_phone o_orderpriority o_clerk'), (23, 'p_comment'),
               (25, 'r_name n_name s_name c_name p_mfgr p_type l_shipinstruct'),
               (40, 's_address c_address'), (44, 'l_comment'), (55, 'p_name'), (79, 'o_comment'),
               (101, 's_comment'), (117, 'c_comment'), (152, 'r_comment n_comment'),
               (199, 'ps_comment')
    ) AS declared (longest, names)
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('r_comment', 'n_comment') THEN 0
            ELSE count(stored_in) - count(value) END AS null_violations,
       count(*) FILTER (
           len(value) > longest OR data_type LIKE 'DECIMAL%' AND regexp_matches(value, '[0-9]{14}')
       ) AS size_violations,
       (max(len(value)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM all_values LEFT JOIN limits USING (column_name)
GROUP BY table_name, column_name
