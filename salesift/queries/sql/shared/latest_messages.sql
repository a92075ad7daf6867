SELECT src_row, * EXCLUDE (src_row, exported_at)
FROM export_feed
QUALIFY row_number() OVER (PARTITION BY src_row ORDER BY exported_at DESC, message_id DESC) = 1
