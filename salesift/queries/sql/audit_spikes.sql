WITH monthly AS (
    SELECT a.*, total.rows_affected AS month_rows
    FROM {{audit_by_month}} AS a JOIN {{audit_by_month}} AS total USING (month)
    WHERE total.check_no = 1
), compared AS (
    SELECT this.month, check_no, this.rows_affected, this.pct_of_rows,
           round(100000 * sum(other.rows_affected) // sum(other.month_rows) * 0.001, 2)::DECIMAL(5, 2)
               AS usual_pct,
           sum(other.rows_affected) / sum(other.month_rows) * this.month_rows AS expected
    FROM monthly AS this JOIN monthly AS other USING (check_no)
    WHERE this.month <> other.month
    GROUP BY this.month, check_no, this.rows_affected, this.pct_of_rows, this.month_rows
)
SELECT * EXCLUDE (expected)
FROM compared
WHERE rows_affected >= 2 * expected AND rows_affected - expected > 4 * sqrt(expected + 1)
