-- Every email spreads along the links to all greater emails, so each learns its group's smallest.
WITH RECURSIVE uses AS (
    SELECT own_email AS email, order_id FROM {{read_export}} WHERE own_email IS NOT NULL
), spokes AS (
    SELECT email, min(email) OVER (PARTITION BY order_id) AS hub
    FROM uses
    WHERE trim(order_id, ' ') <> ''
), links(email, neighbour) AS (
    SELECT DISTINCT unnest([email, hub]), unnest([hub, email]) FROM spokes
), reach(email, origin) AS (
    SELECT email, email FROM uses
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (email) WHERE origin < neighbour
)
SELECT email AS customer_email, min(origin) AS group_email,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY email
