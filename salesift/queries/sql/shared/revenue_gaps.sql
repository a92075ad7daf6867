-- The rows of lines whose total doesn't follow from their text in raw_rows.
WITH priced AS (
    SELECT src_row, clean_quantity,
           if(try_cast(split_part(plain_price, '.', 1) AS INTEGER) < 100000000, plain_price, NULL) AS price
    FROM {{read_rows}}
)
SELECT src_row, line_total, (price::DECIMAL(20, 8) * clean_quantity)::DECIMAL(30, 8) AS raw_total,
       (line_total - coalesce(raw_total, 0))::DECIMAL(30, 8) AS gap
FROM lines LEFT JOIN priced USING (src_row)
WHERE gap <> 0
