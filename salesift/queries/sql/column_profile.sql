WITH names AS (
    SELECT unnest(['order_id', 'order_date', 'status', 'customer_email', 'customer_name', 'country',
                   'city', 'sku', 'product_name', 'category', 'quantity', 'unit_price']) AS column_name
), cells AS (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS uses FROM {{export_cells}}
)
SELECT column_name,
       count(src_row) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_rows,
       count(DISTINCT value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY uses DESC, value) AS top_value,
       coalesce(max(uses), 0) AS top_rows
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
