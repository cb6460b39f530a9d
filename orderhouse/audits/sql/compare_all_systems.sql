WITH
-- include audits/pairwise_findings
SELECT system_a, system_b, query_no,
       count(*) FILTER (verdict = 'row_missing') AS rows_missing,
       count(*) FILTER (verdict = 'column_count') AS rows_misshapen,
       count(*) FILTER (verdict IN ('mismatch', 'unknown_class')) AS mismatches,
       count(*) FILTER (verdict = 'tolerated') AS tolerated
FROM (SELECT DISTINCT system_a, system_b, query_no FROM pairs, result_lines)
LEFT JOIN findings USING (system_a, system_b, query_no)
GROUP BY ALL
