WITH
-- include audits/pairwise_findings
SELECT * EXCLUDE (system_a, system_b) FROM findings WHERE system_a = 'alder' AND system_b = 'birch'
