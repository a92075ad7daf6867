-- One row per row of raw_rows and audit check. The list runs in the order of the check numbers.
SELECT src_row, ordered_at, unnest(range(1, 16))::INTEGER AS check_no, unnest([
    true,
    is_copy,
    own_email IS NULL,
    customer_email <> own_email,
    coalesce(country <> clean_country, true),
    clean_city IS NULL,
    coalesce(status NOT IN ('new', 'paid', 'shipped', 'delivered', 'cancelled'), true),
    ordered_at IS NULL,
    date_format IN ('dmy', 'other'),
    ordered_at > {{usual_cutoff}},
    coalesce(unit_price <> plain_price, true),
    coalesce(quantity NOT SIMILAR TO '[1-9][0-9]*', true),
    m.product_name IS NULL,
    r.product_name <> m.product_name,
    coalesce(trim(r.category, ' ') = '', true)
]) AS hit
FROM (SELECT *, src_row > min(src_row) OVER (PARTITION BY texts) AS is_copy FROM {{read_rows}}) AS r
LEFT JOIN product_master AS m USING (sku)
