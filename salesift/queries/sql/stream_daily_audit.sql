WITH raw_rows AS (SELECT DISTINCT * REPLACE (message_id AS src_row) FROM export_feed)
SELECT exported_at::DATE AS export_day, check_no, count(*) FILTER (hit) AS rows_affected,
       round(100000 * rows_affected // count(*) * 0.001, 2)::DECIMAL(5, 2) AS pct_of_rows
FROM {{check_hits}} JOIN raw_rows USING (src_row)
WHERE check_no <> 2
GROUP BY export_day, check_no
