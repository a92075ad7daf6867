-- The groups in lines that record one sale.
SELECT min(src_row) AS first_src_row, max(src_row) AS last_src_row, order_id, sku, count(*) AS line_count,
       list_sum(list(line_total ORDER BY src_row)[2:])::DECIMAL(22, 2) AS excess_total
FROM lines
GROUP BY order_id, ordered_at, status, customer_email, sku, quantity, unit_price
HAVING line_count > 1
