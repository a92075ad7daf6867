WITH dated AS (
    SELECT *, date_trunc('month', min(ordered_at) OVER (PARTITION BY customer_email))::DATE AS cohort_month
    FROM {{valid_sales}}
), sized AS (
    SELECT *, count(DISTINCT customer_email) OVER (PARTITION BY cohort_month) AS cohort_size FROM dated
)
SELECT cohort_month, date_diff('month', cohort_month, ordered_at)::INTEGER AS months_since,
       count(DISTINCT customer_email) AS customers, sum(line_total)::DECIMAL(22, 2) AS revenue,
       round(100000 * customers // cohort_size * 0.001, 2)::DECIMAL(5, 2) AS retention_pct
FROM sized
GROUP BY cohort_month, months_since, cohort_size
