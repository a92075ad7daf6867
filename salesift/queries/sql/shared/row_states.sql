-- Where each row of judged stands.
SELECT src_row, reason, l.status, l.customer_email, l.line_total, coalesce(cells, 0)::INTEGER AS changed_cells
FROM judged
LEFT JOIN {{kept_lines}} AS l USING (src_row)
LEFT JOIN (SELECT src_row, count(*) AS cells FROM {{logged_changes}} GROUP BY src_row) USING (src_row)
