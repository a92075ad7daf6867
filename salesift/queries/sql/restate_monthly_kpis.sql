WITH new_report AS (
    WITH judged AS {{judged_merged_export}}, lines AS {{kept_lines}}
    FROM {{monthly_report}}
)
SELECT month, coalesce(o.revenue, 0) AS old_revenue, coalesce(n.revenue, 0) AS new_revenue,
       (new_revenue - old_revenue)::DECIMAL(22, 2) AS revenue_change,
       coalesce(o.orders, 0) AS old_orders, coalesce(n.orders, 0) AS new_orders,
       coalesce(o.units, 0) AS old_units, coalesce(n.units, 0) AS new_units,
       coalesce(o.customers, 0) AS old_customers, coalesce(n.customers, 0) AS new_customers
FROM {{export_to_reports}} AS o FULL JOIN new_report AS n USING (month)
WHERE revenue_change <> 0 OR old_orders <> new_orders OR old_units <> new_units
   OR old_customers <> new_customers
