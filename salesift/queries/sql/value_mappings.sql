SELECT column_name, raw_value, standard_value, count(*) AS row_count
FROM (
    SELECT unnest(['status', 'country']) AS column_name,
           unnest([status, country]) AS raw_value,
           unnest([
               if(clean_status IN ('new', 'paid', 'shipped', 'delivered', 'cancelled'), clean_status, NULL),
               clean_country
           ]) AS standard_value
    FROM {{read_export}}
)
GROUP BY column_name, raw_value, standard_value
