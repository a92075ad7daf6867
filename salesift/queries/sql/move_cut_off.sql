WITH earlier AS {{judged_export}}, later AS (
    WITH raw_rows AS (FROM sales_export), products AS (FROM product_master),
         cutoff AS (SELECT TIMESTAMP '2027-01-01 00:00:00'), judged AS {{judged_rows}}
    SELECT states.*, kept.ordered_at
    FROM {{row_states}} AS states LEFT JOIN {{kept_lines}} AS kept USING (src_row)
)
SELECT src_row, later.reason, later.ordered_at, later.status, later.customer_email, later.line_total,
       changed_cells, earlier.reason IS NOT NULL AND later.reason IS NULL AS released
FROM later JOIN earlier USING (src_row)
