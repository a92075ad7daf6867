SELECT src_row, clean_quantity AS quantity, clean_price AS unit_price, line_total
FROM {{read_export}}
