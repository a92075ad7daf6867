-- The orders in lines with several emails, statuses or times.
SELECT order_id, count(*) AS line_count, count(DISTINCT customer_email) AS emails,
       count(DISTINCT status) AS statuses, count(DISTINCT ordered_at) AS times
FROM lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING greatest(emails, statuses, times) > 1
