WITH raw_rows AS (FROM sales_export), products AS {{master_upsert}}, cutoff AS {{usual_cutoff}}
SELECT src_row, o.reason AS old_reason, n.reason AS new_reason,
       if(o.reason IS NULL, o.master_name, NULL) AS old_product_name,
       if(n.reason IS NULL, n.master_name, NULL) AS new_product_name,
       if(o.reason IS NULL, o.master_category, NULL) AS old_category,
       if(n.reason IS NULL, n.master_category, NULL) AS new_category
FROM {{judged_export}} AS o JOIN {{judged_rows}} AS n USING (src_row)
WHERE old_reason IS DISTINCT FROM new_reason
   OR old_product_name IS DISTINCT FROM new_product_name
   OR old_category IS DISTINCT FROM new_category
