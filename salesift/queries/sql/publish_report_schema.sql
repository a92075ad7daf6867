(WITH judged AS {{judged_archive}} SELECT 'first_cleanup' AS moment, * FROM {{report_sizes}})
UNION ALL
(WITH judged AS {{judged_export}} SELECT 'second_cleanup', * FROM {{report_sizes}})
