FROM shop_order_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY order_no, sku)
