-- The rows and the revenue of each report over the cleanup of judged.
WITH sales AS (FROM {{kept_lines}} WHERE status <> 'cancelled'), buyers AS (
    SELECT count(DISTINCT order_id) AS orders FROM sales GROUP BY customer_email
), totals AS (
    SELECT [count(*), count(DISTINCT date_trunc('month', ordered_at)), count(DISTINCT category),
            count(DISTINCT sku), count(DISTINCT country), count(DISTINCT customer_email),
            (SELECT count(DISTINCT [orders > 1, orders > 5]) FROM buyers)] AS sizes,
           sum(line_total)::DECIMAL(22, 2) AS revenue
    FROM sales
)
SELECT unnest(['valid_sales', 'monthly_kpis', 'category_sales', 'product_ranking', 'country_sales',
               'customer_summary', 'customer_segments']) AS report,
       unnest(sizes) AS row_count, revenue
FROM totals
