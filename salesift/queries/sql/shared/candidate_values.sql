-- The typed values of the rows in judged.
SELECT src_row, order_id, ordered_at, clean_status AS status, clean_email AS customer_email,
       trim(customer_name, ' ') AS customer_name, clean_country AS country, clean_city AS city,
       sku, master_name AS product_name, master_category AS category, clean_quantity AS quantity,
       clean_price AS unit_price, line_total, copy_no, email_recovered, reason
FROM judged
