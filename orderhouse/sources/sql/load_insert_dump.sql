WITH
-- include sources/insert_statements
, delivered AS (FROM insert_statements)
SELECT * EXCLUDE (lines_read)
FROM (
-- include sources/load_accounts
)
