WITH raw_rows AS (FROM archive_export), products AS (FROM product_master), cutoff AS {{usual_cutoff}}
FROM {{judged_rows}}
