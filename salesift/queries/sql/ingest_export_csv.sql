SELECT src_row, file_name, byte_offset, f[1] AS order_id, f[2] AS order_date, f[3] AS status,
       f[4] AS customer_email, f[5] AS customer_name, f[6] AS country, f[7] AS city, f[8] AS sku,
       f[9] AS product_name, f[10] AS category, f[11] AS quantity, f[12] AS unit_price
FROM (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),', 1)
    ] AS f
    FROM {{classified_csv_lines}}
    WHERE kind = 'record'
)
