WITH
-- include sources/delimited_lines
, delivered AS (FROM delimited_lines WHERE starts_with(file_name, 'bulk/' || table_name || '.tbl'))
-- include sources/load_accounts
