WITH raw_rows AS {{latest_messages}}, lines AS (
    SELECT order_id, ordered_at, own_email AS customer_email, nullif(clean_status, '') AS status
    FROM {{read_rows}}
)
FROM {{inconsistent_orders}}
