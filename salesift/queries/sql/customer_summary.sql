WITH customer_orders AS (
    SELECT customer_email, max(COLUMNS(['customer_name', 'country'])), sum(line_total) AS total,
           min(ordered_at) AS earliest, max(ordered_at) AS latest
    FROM {{valid_sales}}
    GROUP BY customer_email, order_id
)
SELECT customer_email, max(COLUMNS(['customer_name', 'country'])), count(*) AS orders,
       sum(total)::DECIMAL(22, 2) AS revenue,
       min(earliest)::DATE AS first_order, max(latest)::DATE AS last_order,
       if(orders > 5, '3 loyal (6+ orders)', if(orders > 1, '2 repeat (2-5 orders)', '1 one-time')) AS segment
FROM customer_orders
GROUP BY customer_email
