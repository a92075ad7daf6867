WITH places AS (
    SELECT DISTINCT country, city, dense_rank() OVER (ORDER BY country, city) - 1 AS place
    FROM shop_customers
    WHERE country IS NOT NULL AND city IS NOT NULL
), customers AS (
    SELECT customer_id, (SELECT nullif(count(*), 0) FROM places) AS n FROM shop_customers
)
SELECT customer_id, format('customer{}@example.com', customer_id) AS email, country, city
FROM customers LEFT JOIN places ON place = (7 * customer_id::HUGEINT % n + n) % n
