-- For each column, the first of its divisors that divides the key picks the spelling.
WITH picked AS (
    SELECT *,
           ordered_at + to_years(if(order_no % 4999 = 0, 3, 0)) AS shown_at,
           [n FOR n IN [17, 43] IF order_no % n = 0][1] AS status_by,
           [n FOR n IN [211, 37, 41] IF line_no % n = 0][1] AS email_by,
           [n FOR n IN [23, 29, 31] IF order_no % n = 0][1] AS country_by,
           [n FOR n IN [20, 53] IF customer_id % n = 0][1] AS city_by,
           [n FOR n IN [45, 61] IF line_no % n = 0][1] AS name_by,
           [n FOR n IN [331, 997, 1499] IF line_no % n = 0][1] AS quantity_by,
           [n FOR n IN [33, 97] IF line_no % n = 0][1] AS price_by,
           MAP {'Poland': 'PL', 'Germany': 'DE', 'Ukraine': 'UA',
                'Czechia': 'CZ', 'Netherlands': 'NL', 'Spain': 'ES'}[country] AS code,
           unit_price::TEXT AS price
    FROM {{flatten_sales}}
)
SELECT line_no,
       order_id,
       if(order_no % 19 = 0, strftime(shown_at, '%d.%m.%Y %H:%M'), strftime(shown_at, '%Y-%m-%d %H:%M:%S'))
           AS order_date,
       if(order_no % 5 = 0 AND status = 'cancelled', 'canceled', MAP {
           1: status,
           17: array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(status, ' ')], ' '),
           43: upper(status) || ' '
       }[coalesce(status_by, 1)]) AS status,
       MAP {1: customer_email, 211: '', 37: upper(customer_email), 41: customer_email || ' '}
           [coalesce(email_by, 1)] AS customer_email,
       customer_name,
       MAP {1: country, 23: code, 29: lower(country), 31: upper(country) || ' '}
           [coalesce(country_by, 1)] AS country,
       MAP {1: city, 20: NULL, 53: ''}[coalesce(city_by, 1)] AS city,
       if(line_no % 487 = 0, format('SKU-9{:03d}', line_no % 900), sku) AS sku,
       MAP {1: product_name, 45: lower(product_name), 61: product_name || ' (old)'}
           [coalesce(name_by, 1)] AS product_name,
       if(line_no % 73 = 0, '', category) AS category,
       MAP {1: quantity::TEXT, 331: '0', 997: '-1', 1499: ''}[coalesce(quantity_by, 1)] AS quantity,
       MAP {1: price, 33: replace(price, '.', ','), 97: '$' || price}[coalesce(price_by, 1)] AS unit_price
FROM picked
