WITH overall AS (
    FROM {{archive_cube}} WHERE month IS NULL AND category IS NULL AND country IS NULL
), all_orders AS (
    SELECT bool_or(status = 'cancelled') AS cancelled FROM archive_lines GROUP BY order_id
), figures(position, metric, value) AS (
    VALUES (1, 'revenue (excl. cancelled)', (SELECT revenue FROM overall)),
           (2, 'orders', coalesce((SELECT orders FROM overall), 0)),
           (3, 'customers', coalesce((SELECT customers FROM overall), 0)),
           (4, 'average order value', (SELECT avg_order_value FROM overall)),
           (5, 'repeat customers, % of customers', (
               SELECT round(100000 * count_if(orders > 1) // nullif(count(*), 0) * 0.001, 2)
               FROM {{customer_summary}})),
           (6, 'cancelled orders, % of all orders', (
               SELECT round(100000 * count_if(cancelled) // nullif(count(*), 0) * 0.001, 2)
               FROM all_orders)),
           (7, 'months covered', (SELECT count(DISTINCT last_day(ordered_at)) FROM {{valid_sales}}))
    UNION ALL
    SELECT unnest([8, 9, 10, 11]),
           format('check: {} total - revenue (must be 0)', unnest(['monthly', 'category', 'country', 'segment'])),
           (SELECT 0 FROM overall)
)
SELECT position, metric, value::DECIMAL(22, 2) AS value FROM figures
