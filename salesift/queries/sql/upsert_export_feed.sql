FROM {{latest_messages}}
UNION ALL BY NAME
FROM sales_export ANTI JOIN export_feed USING (src_row)
