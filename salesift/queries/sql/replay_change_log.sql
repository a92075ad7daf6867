WITH cells AS (
    SELECT src_row,
           unnest(['status', 'customer_email', 'country', 'city',
                   'order_date', 'unit_price', 'product_name', 'category']) AS column_name,
           unnest([e.status, e.customer_email, e.country, e.city,
                   e.order_date, e.unit_price, e.product_name, e.category]) AS raw_value,
           unnest([l.status, l.customer_email, l.country, l.city, strftime(ordered_at, '%Y-%m-%d %H:%M:%S'),
                   l.unit_price::TEXT, l.product_name, l.category]) AS stored_value
    FROM archive_export AS e JOIN archive_lines AS l USING (src_row)
), entries AS (
    SELECT src_row, column_name, count(*) AS pairs, max(old_value) AS old_value, max(new_value) AS new_value
    FROM (SELECT DISTINCT * EXCLUDE (rule) FROM archive_changes)
    GROUP BY src_row, column_name
)
SELECT cells.*,
       CASE WHEN pairs > 1 THEN 'conflicting entries'
            WHEN pairs IS NULL AND raw_value IS DISTINCT FROM stored_value THEN 'unlogged change'
            WHEN pairs = 1 AND old_value IS DISTINCT FROM raw_value THEN 'wrong old value'
            WHEN pairs = 1 AND new_value IS DISTINCT FROM stored_value THEN 'wrong new value' END AS problem
FROM cells LEFT JOIN entries USING (src_row, column_name)
WHERE problem IS NOT NULL
