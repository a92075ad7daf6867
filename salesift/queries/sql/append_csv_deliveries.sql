WITH appended AS (
    SELECT * REPLACE (src_row + (SELECT coalesce(max(src_row), 0) FROM sales_export) AS src_row)
    FROM {{ingest_export_csv}}
), raw_rows AS (
    FROM sales_export UNION ALL SELECT * EXCLUDE (file_name, byte_offset) FROM appended
), products AS (FROM product_master), cutoff AS {{usual_cutoff}}, judged AS {{judged_rows}}
SELECT src_row, file_name, byte_offset, reason, states.customer_email, line_total, changed_cells
FROM {{row_states}} AS states LEFT JOIN appended USING (src_row)
