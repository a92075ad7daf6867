WITH segments AS (
    SELECT segment, count(*) AS customers, sum(c.orders)::BIGINT AS orders,
           sum(c.revenue)::DECIMAL(22, 2) AS revenue, sum(100 * c.revenue)::HUGEINT AS cents
    FROM {{customer_summary}} AS c
    GROUP BY segment
)
SELECT * EXCLUDE (cents),
       round(100000 * customers // sum(customers) OVER () * 0.001, 2)::DECIMAL(5, 2) AS customers_share_pct,
       round(100000 * cents // nullif(sum(cents) OVER (), 0) * 0.001, 2)::DECIMAL(9, 2) AS revenue_share_pct
FROM segments
