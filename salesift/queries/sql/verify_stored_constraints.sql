SELECT 'lines_key' AS constraint_name, count(*) AS violations
FROM (SELECT src_row FROM archive_lines GROUP BY src_row HAVING count(*) > 1)
UNION ALL SELECT 'rejects_key', count(*)
FROM (SELECT src_row FROM archive_rejects GROUP BY src_row HAVING count(*) > 1)
UNION ALL SELECT 'lines_not_null', (SELECT count(*) FROM archive_lines) - count(*)
FROM archive_lines WHERE COLUMNS(* EXCLUDE (customer_name, city)) IS NOT NULL
UNION ALL SELECT 'rejects_not_null', count(*)
FROM archive_rejects WHERE src_row IS NULL OR reason IS NULL
UNION ALL SELECT 'changes_not_null', count(*)
FROM archive_changes WHERE src_row IS NULL OR column_name IS NULL OR rule IS NULL
UNION ALL SELECT 'status_domain', count(*)
FROM archive_lines WHERE status NOT IN ('new', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL SELECT 'quantity_positive', count(*) FROM archive_lines WHERE quantity <= 0
UNION ALL SELECT 'price_not_negative', count(*) FROM archive_lines WHERE unit_price < 0
UNION ALL SELECT 'line_total_derived', count(*)
FROM archive_lines WHERE line_total <> unit_price::DECIMAL(24, 2) * quantity
UNION ALL SELECT 'sku_reference', count(sku) FROM archive_lines ANTI JOIN product_master USING (sku)
