WITH raw_rows AS {{latest_messages}}, products AS (FROM product_master), cutoff AS {{usual_cutoff}}
FROM {{judged_rows}}
