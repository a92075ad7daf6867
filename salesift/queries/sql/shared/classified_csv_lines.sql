WITH bare AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS line
    FROM export_csv_lines
), classified AS (
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN line = 'order_id,order_date,status,customer_email,customer_name,country,city,'
                    || 'sku,product_name,category,quantity,unit_price' THEN 'header'
        WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){12}') THEN 'record'
        ELSE 'malformed' END AS kind
    FROM bare
)
SELECT *,
       if(kind = 'record', rank() OVER (PARTITION BY kind ORDER BY file_name, byte_offset), NULL) AS src_row
FROM classified
