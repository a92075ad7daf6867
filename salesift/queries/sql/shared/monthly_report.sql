-- The monthly report of lines.
SELECT month, revenue, orders, units, customers, avg_order_value,
       round(10000 * (cents - earlier) // nullif(earlier, 0) * 0.01, 1)::DECIMAL(26, 1) AS mom_growth_pct
FROM (
    SELECT *, lag(cents) OVER (ORDER BY month) AS earlier
    FROM {{sales_cube}}
    WHERE month IS NOT NULL AND category IS NULL AND country IS NULL
)
