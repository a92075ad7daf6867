WITH archived AS (WITH judged AS {{judged_archive}} FROM {{table_sizes}}),
recent AS (WITH judged AS {{judged_export}} FROM {{table_sizes}}),
sizes AS (
    SELECT unnest(['clean_lines', 'reject_rows', 'change_log']) AS table_name,
           unnest([a.clean_rows, a.rejected_rows, a.log_entries]) AS old_rows,
           unnest([r.clean_rows, r.rejected_rows, r.log_entries]) AS new_rows
    FROM archived AS a POSITIONAL JOIN recent AS r
)
SELECT unnest([1, 2, 3]) AS run_no, table_name,
       unnest([old_rows, new_rows, new_rows]) AS visible_rows,
       unnest([old_rows, old_rows + new_rows, new_rows]) AS stored_rows
FROM sizes
