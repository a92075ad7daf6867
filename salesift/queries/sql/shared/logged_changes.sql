-- The change log of judged. The four lists run in parallel.
FROM (
    SELECT src_row,
           unnest(['status', 'customer_email', 'country', 'city',
                   'order_date', 'unit_price', 'product_name', 'category']) AS column_name,
           unnest([status, customer_email, country, city,
                   order_date, unit_price, product_name, category]) AS old_value,
           unnest([clean_status, clean_email, clean_country, clean_city,
                   ordered_at::TEXT, clean_price::TEXT, master_name, master_category]) AS new_value,
           unnest([
               'trim, lowercase, canceled -> cancelled',
               if(own_email IS NULL, 'filled from another line of the same order', 'trim, lowercase'),
               'mapped to standard country name',
               'blank converted to NULL',
               'converted to ISO timestamp',
               'removed currency symbol / decimal comma',
               'replaced with product master name',
               'filled from product master'
           ]) AS rule
    FROM judged
    WHERE reason IS NULL
)
WHERE old_value IS DISTINCT FROM new_value
