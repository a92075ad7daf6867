WITH raw_rows AS (
    SELECT src_row, ordered_at::TEXT AS order_date,
           COLUMNS(* EXCLUDE (src_row, ordered_at, line_total))::TEXT
    FROM {{clean_lines}}
), hits AS (
    SELECT check_no, true AS is_raw, reason
    FROM {{export_check_hits}} LEFT JOIN {{reject_rows}} USING (src_row)
    WHERE hit
    UNION ALL
    SELECT check_no, false, NULL FROM {{check_hits}} WHERE hit
)
SELECT check_no::INTEGER AS check_no, count(*) FILTER (is_raw) AS rows_before,
       count(reason) AS rows_rejected, count(*) FILTER (NOT is_raw) AS rows_after
FROM range(1, 16) AS checks(check_no) LEFT JOIN hits USING (check_no)
GROUP BY 1
