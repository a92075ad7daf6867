SELECT * EXCLUDE (cents, avg_order_value) FROM {{archive_cube}}
