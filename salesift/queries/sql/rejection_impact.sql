SELECT count(*) FILTER (kept_lines > 0 AND lost_lines > 0) AS partial_orders,
       count(*) FILTER (kept_lines = 0) AS lost_orders,
       count(*) FILTER (lost_lines = 0) AS intact_orders
FROM {{order_losses}}
