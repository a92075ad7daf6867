WITH raw_rows AS {{upsert_export_feed}}, products AS (FROM product_master), cutoff AS {{usual_cutoff}}
FROM {{judged_rows}}
