SELECT coalesce(reason, if(clean_status = 'cancelled', 'cancelled', 'revenue')) AS outcome,
       count(*) AS row_count,
       count(line_total) AS priced_rows,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS amount
FROM {{judged_export}}
GROUP BY outcome
