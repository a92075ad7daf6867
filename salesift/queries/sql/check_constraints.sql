SELECT 'line_key' AS constraint_name, count(sku) AS violations
FROM (SELECT sku FROM shop_order_lines GROUP BY order_no, sku HAVING count(*) > 1)
UNION ALL SELECT 'email_key', count(email)
FROM (SELECT email FROM shop_customers GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'line_not_null', count(*)
FROM shop_order_lines WHERE sku IS NULL OR quantity IS NULL OR price_factor IS NULL
UNION ALL SELECT 'order_not_null', count(*)
FROM shop_orders WHERE ordered_at IS NULL OR customer_id IS NULL OR status IS NULL
UNION ALL SELECT 'status_domain', count(*)
FROM shop_orders WHERE status NOT IN ('new', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL SELECT 'quantity_positive', count(*) FROM shop_order_lines WHERE quantity <= 0
UNION ALL SELECT 'price_not_negative', count(*) FROM shop_order_lines WHERE price_factor < 0
UNION ALL SELECT 'sku_reference', count(sku) FROM shop_order_lines ANTI JOIN product_master USING (sku)
UNION ALL SELECT 'order_reference', count(order_no) FROM shop_order_lines ANTI JOIN shop_orders USING (order_no)
UNION ALL SELECT 'customer_reference', count(customer_id)
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
