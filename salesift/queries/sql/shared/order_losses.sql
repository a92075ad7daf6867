SELECT order_id,
       count(*) - count(reason) AS kept_lines,
       count(reason) AS lost_lines,
       count(reason) FILTER (line_total IS NULL) AS unpriced_lines,
       coalesce(sum(line_total) FILTER (reason IS NULL), 0)::DECIMAL(22, 2) AS kept_total,
       coalesce(sum(line_total) FILTER (reason IS NOT NULL), 0)::DECIMAL(22, 2) AS lost_total
FROM {{judged_export}}
WHERE order_id IS NOT NULL AND copy_no = 1
GROUP BY order_id
