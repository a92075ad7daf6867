SELECT src_row, reason, array_to_string(faults, ' | ') AS all_reasons,
       len(faults)::INTEGER AS fault_count, raw.* EXCLUDE (src_row)
FROM {{judged_export}}
JOIN sales_export AS raw USING (src_row)
WHERE reason IS NOT NULL AND copy_no = 1
