SELECT src_row, min(src_row) OVER same_sale AS first_src_row, line_total
FROM {{clean_lines}}
WINDOW same_sale AS (
    PARTITION BY upper(trim(order_id, ' ')), date_trunc('minute', ordered_at),
                 status, customer_email, sku, quantity, unit_price
)
QUALIFY src_row > first_src_row
