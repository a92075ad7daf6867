-- The faults of raw_rows and products, and what a run on them would publish.
WITH cutoff AS {{usual_cutoff}}, judged AS {{judged_rows}}, input_faults AS (
    SELECT (SELECT count(*) FROM (SELECT 1 FROM raw_rows GROUP BY src_row HAVING count(*) > 1))
               AS repeated_src_rows,
           (SELECT count(*) FROM (SELECT 1 FROM products GROUP BY sku HAVING count(sku) > 1))
               AS repeated_skus,
           count(*) - count(sku || product_name || category || list_price) AS incomplete_products
    FROM products
), published AS (
    SELECT count(*) AS audited_rows, count(*) - count(reason) AS clean_rows,
           count(reason) AS rejected_rows,
           coalesce(sum(line_total) FILTER (reason IS NULL AND clean_status <> 'cancelled'), 0)
               ::DECIMAL(22, 2) AS revenue
    FROM judged
)
SELECT input_faults.*, repeated_src_rows + repeated_skus + incomplete_products = 0 AS accepted,
       published.*
FROM input_faults POSITIONAL JOIN published
