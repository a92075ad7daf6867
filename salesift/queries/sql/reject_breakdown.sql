SELECT reason, count(*) AS row_count,
       round(100000 * row_count // (SELECT count(*) FROM sales_export) * 0.001, 2)::DECIMAL(5, 2)
           AS pct_of_rows
FROM {{reject_rows}}
GROUP BY reason
