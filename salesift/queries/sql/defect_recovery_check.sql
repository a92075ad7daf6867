WITH raw_rows AS {{build_test_export}}, products AS (FROM product_master), cutoff AS {{usual_cutoff}},
compared AS (
    SELECT unnest(range(9)) AS position, unnest([
        j.ordered_at IS NOT DISTINCT FROM date_trunc('second', tidy.ordered_at),
        clean_status IS NOT DISTINCT FROM tidy.status,
        clean_email IS NOT DISTINCT FROM tidy.customer_email,
        clean_country IS NOT DISTINCT FROM tidy.country,
        clean_city IS NOT DISTINCT FROM tidy.city,
        master_name IS NOT DISTINCT FROM tidy.product_name,
        master_category IS NOT DISTINCT FROM tidy.category,
        clean_quantity IS NOT DISTINCT FROM tidy.quantity,
        clean_price IS NOT DISTINCT FROM tidy.unit_price
    ]) AS is_equal
    FROM {{judged_rows}} AS j JOIN {{flatten_sales}} AS tidy USING (line_no)
    WHERE reason IS NULL
), names AS (
    SELECT unnest(range(9)) AS position,
           unnest(['ordered_at', 'status', 'customer_email', 'country', 'city',
                   'product_name', 'category', 'quantity', 'unit_price']) AS column_name
)
SELECT column_name, count(is_equal) AS kept_rows, count(*) FILTER (is_equal) AS equal_rows,
       count(*) FILTER (NOT is_equal) AS different_rows
FROM names LEFT JOIN compared USING (position)
GROUP BY column_name
