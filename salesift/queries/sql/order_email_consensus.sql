SELECT order_id,
       count(*) AS line_count,
       count(*) - count(own_email) AS missing_lines,
       count(DISTINCT own_email) AS distinct_emails,
       if(distinct_emails = 1, max(own_email), NULL) AS order_email,
       if(distinct_emails = 1, missing_lines, 0) AS recovered_lines
FROM {{read_export}}
WHERE order_id IS NOT NULL
GROUP BY order_id
