-- The wrong cells in lines. The four lists run in parallel.
SELECT * EXCLUDE (offends)
FROM (
    SELECT src_row,
           unnest(['customer_email', 'country', 'ordered_at', 'product_name', 'category']) AS column_name,
           unnest([4, 5, 6, 7, 7]) AS check_no,
           unnest([customer_email, country, strftime(ordered_at, '%Y-%m-%d %H:%M:%S'),
                   lines.product_name, lines.category]) AS found_value,
           unnest([
               lower(trim(customer_email, ' ')) <> customer_email,
               country NOT IN ('Poland', 'Germany', 'Ukraine', 'Czechia', 'Netherlands', 'Spain'),
               ordered_at > {{usual_cutoff}},
               lines.product_name <> product_master.product_name,
               lines.category <> product_master.category
           ]) AS offends
    FROM lines LEFT JOIN product_master USING (sku)
)
WHERE offends
