-- Each row of raw_rows beside the values that can be read from it alone.
WITH countries(name, code) AS (
    VALUES ('Poland', 'PL'), ('Germany', 'DE'), ('Ukraine', 'UA'),
           ('Czechia', 'CZ'), ('Netherlands', 'NL'), ('Spain', 'ES')
), shaped AS (
    SELECT *,
           [order_id, order_date, status, customer_email, customer_name, country, city,
            sku, product_name, category, quantity, unit_price] AS texts,
           CASE WHEN order_date IS NULL THEN 'missing'
                WHEN translate(order_date, '012345678', '999999999') = '9999-99-99 99:99:99' THEN 'iso'
                WHEN translate(order_date, '012345678', '999999999') = '99.99.9999 99:99' THEN 'dmy'
                ELSE 'other' END AS date_format,
           try_strptime(order_date, ['%Y-%m-%d %H:%M:%S', '%d.%m.%Y %H:%M']) AS any_time,
           lower(trim(status, ' ')) AS folded_status,
           translate(trim(unit_price, ' '), ',$', '.') AS price_digits
    FROM raw_rows
)
SELECT shaped.*,
       if(date_format IN ('iso', 'dmy') AND year(any_time) > 0, any_time, NULL) AS ordered_at,
       if(folded_status = 'canceled', 'cancelled', folded_status) AS clean_status,
       lower(nullif(trim(customer_email, ' '), '')) AS own_email,
       countries.name AS clean_country,
       nullif(trim(city, ' '), '') AS clean_city,
       if(quantity SIMILAR TO '[1-9][0-9]*', try_cast(quantity AS INTEGER), NULL) AS clean_quantity,
       if(price_digits SIMILAR TO '[0-9]+([.][0-9]+)?', price_digits, NULL) AS plain_price,
       try_cast(try_cast(plain_price AS DECIMAL(18, 2)) AS DECIMAL(10, 2)) AS clean_price,
       try_cast(clean_price::DECIMAL(24, 2) * clean_quantity AS DECIMAL(12, 2)) AS line_total
FROM shaped
LEFT JOIN countries ON upper(trim(country, ' ')) IN (code, upper(name))
