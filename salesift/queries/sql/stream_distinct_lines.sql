SELECT DISTINCT * EXCLUDE (message_id, exported_at, src_row) FROM export_feed
