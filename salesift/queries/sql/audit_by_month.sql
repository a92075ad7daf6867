SELECT date_trunc('month', ordered_at)::DATE AS month, check_no, count(*) FILTER (hit) AS rows_affected,
       round(100000 * rows_affected // count(*) * 0.001, 2)::DECIMAL(5, 2) AS pct_of_rows
FROM {{export_check_hits}}
GROUP BY month, check_no
