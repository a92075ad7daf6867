SELECT country, customers, orders, revenue, avg_order_value,
       round(100000 * cents // nullif(sum(cents) OVER (), 0) * 0.001, 2)::DECIMAL(9, 2) AS revenue_share_pct
FROM {{archive_cube}}
WHERE country IS NOT NULL AND month IS NULL AND category IS NULL
