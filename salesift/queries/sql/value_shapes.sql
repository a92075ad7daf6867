SELECT column_name,
       value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g')
            .regexp_replace('[a-z]', 'a', 'g') AS shape,
       count(*) AS row_count, min(src_row) AS first_src_row, arg_min(value, src_row) AS example
FROM {{export_cells}}
WHERE value IS NOT NULL AND column_name IN ('order_id', 'order_date', 'sku', 'quantity', 'unit_price')
GROUP BY column_name, shape
