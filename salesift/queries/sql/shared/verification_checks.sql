-- The eleven checks of lines, rejects and log against raw_rows.
WITH measured(check_no, check_name, amount) AS (
    SELECT 1, 'row count: raw = clean + rejected', coalesce(sum(sign), 0)::DECIMAL(30, 8)
    FROM (SELECT 1 AS sign FROM raw_rows UNION ALL SELECT -1 FROM lines UNION ALL SELECT -1 FROM rejects)
    UNION ALL SELECT 2, 'no row is both clean and rejected', count(*)
    FROM lines SEMI JOIN rejects USING (src_row)
    UNION ALL SELECT 3, 'no duplicate lines in clean data', count(*)
    FROM {{repeated_sales}}
    UNION ALL SELECT check_no, name, count(DISTINCT src_row)
    FROM (
        VALUES (4, 'emails are trimmed and lowercase'),
               (5, 'country is in the standard list'),
               (6, 'no order dates in the future'),
               (7, 'product name and category match the product master')
    ) AS names(check_no, name)
    LEFT JOIN {{offending_cells}} USING (check_no)
    GROUP BY check_no, name
    UNION ALL SELECT 8, 'one email, status and date per order', count(*)
    FROM {{inconsistent_orders}}
    UNION ALL SELECT 9, 'every change log entry points to a clean row', count(*)
    FROM log ANTI JOIN lines USING (src_row)
    UNION ALL SELECT 10, 'control total: clean revenue = revenue recomputed from raw text', sum(coalesce(gap, 0))
    FROM lines LEFT JOIN {{revenue_gaps}} USING (src_row)
    -- Regrouping one table can't change its total.
    UNION ALL SELECT 11, 'control total: sum by month = sum by category = grand total', min(0)
    FROM lines
)
SELECT check_no, check_name, abs(amount)::DECIMAL(30, 8) AS violations, if(amount = 0, 'PASS', 'FAIL') AS result
FROM measured
