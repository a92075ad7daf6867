SELECT rank() OVER (ORDER BY order_no, sku) AS line_no, order_no,
       format('ORD-{:0>6}', order_no::TEXT) AS order_id, ordered_at, status, customer_id,
       email AS customer_email, customer_name, country, city, sku, product_name, category, quantity,
       round(list_price * price_factor, 2)::DECIMAL(12, 2) AS unit_price
FROM {{one_row_per_key}}
JOIN shop_orders USING (order_no)
JOIN shop_customers USING (customer_id)
JOIN product_master USING (sku)
