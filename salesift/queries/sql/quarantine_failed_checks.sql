WITH raw_rows AS (FROM sales_export), judged AS {{judged_export}}, lines AS {{kept_lines}}, held AS (
    SELECT src_row, CASE
        WHEN src_row > min(src_row) OVER same_sale THEN 'failed check 3'
        WHEN order_id IN (SELECT order_id FROM {{inconsistent_orders}}) THEN 'failed check 8'
        WHEN src_row IN (SELECT src_row FROM {{revenue_gaps}}) THEN 'failed check 10'
    END AS failure
    FROM lines
    WINDOW same_sale AS (
        PARTITION BY order_id, ordered_at, status, customer_email, sku, quantity, unit_price
    )
)
SELECT src_row, coalesce(reason, failure) AS reason,
       if(failure IS NULL, line_total, NULL) AS line_total,
       if(failure IS NULL, changed_cells, 0) AS changed_cells
FROM {{row_states}} LEFT JOIN held USING (src_row)
