WITH lines AS (FROM archive_lines), raw_rows AS (FROM archive_export)
FROM {{revenue_gaps}}
