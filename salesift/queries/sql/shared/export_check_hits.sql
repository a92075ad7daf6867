WITH raw_rows AS (FROM sales_export)
FROM {{check_hits}}
