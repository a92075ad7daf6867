-- The figures of the uncancelled rows of lines, for every subset of month, category and country.
-- Ratios are taken from whole cents and cut off one place early, as DuckDB divides in floats.
SELECT month, category, country,
       sum(line_total)::DECIMAL(22, 2) AS revenue,
       sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_email) AS customers,
       (100 * revenue)::HUGEINT AS cents,
       round(10 * cents // orders * 0.001, 2)::DECIMAL(22, 2) AS avg_order_value
FROM (SELECT *, date_trunc('month', ordered_at)::DATE AS month FROM lines WHERE status <> 'cancelled')
GROUP BY CUBE (month, category, country)
HAVING count(*) > 0
