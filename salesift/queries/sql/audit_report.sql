WITH checks AS (
    SELECT unnest(range(1, 16))::INTEGER AS check_no, unnest([
        'total rows in export',
        'exact duplicate rows (extra copies)',
        'customer email missing',
        'customer email not normalized',
        'country not in standard list',
        'city missing',
        'status not in standard list',
        'order date not parseable',
        'order date not in ISO format',
        'order date in the future',
        'unit price not a plain number',
        'quantity missing or not positive',
        'SKU not in product master',
        'product name differs from master',
        'category missing'
    ]) AS check_name
)
SELECT check_no, check_name, count(*) FILTER (hit) AS rows_affected,
       round(100000 * rows_affected // nullif(count(src_row), 0) * 0.001, 2)::DECIMAL(5, 2) AS pct_of_rows
FROM checks LEFT JOIN {{export_check_hits}} USING (check_no)
GROUP BY check_no, check_name
