WITH lines AS (FROM archive_lines)
FROM {{monthly_report}}
