FROM sales_export
