WITH raw_rows AS (FROM sales_export), products AS (FROM product_master), cutoff AS {{usual_cutoff}}
FROM {{judged_rows}}
