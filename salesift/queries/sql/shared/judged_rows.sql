-- raw_rows with their candidate values and faults, given products and cutoff.
WITH staged AS (
    SELECT r.*,
           p.product_name AS master_name,
           p.category AS master_category,
           rank() OVER (PARTITION BY texts ORDER BY src_row) AS copy_no,
           own_email IS NULL AND order_id IS NOT NULL
               AND count(DISTINCT own_email) OVER same_order = 1 AS email_recovered,
           if(email_recovered, max(own_email) OVER same_order, own_email) AS clean_email
    FROM {{read_rows}} AS r
    LEFT JOIN products AS p USING (sku)
    WINDOW same_order AS (PARTITION BY order_id)
), faulted AS (
    SELECT *, list_filter([
        if(copy_no > 1, 'exact duplicate of an earlier row', NULL),
        if(ordered_at IS NULL, 'order date not parseable', NULL),
        if(ordered_at > (FROM cutoff), 'order date in the future', NULL),
        if(master_name IS NULL, 'SKU not in product master', NULL),
        if(clean_quantity IS NULL, 'quantity missing or not positive', NULL),
        if(clean_price IS NULL, 'unit price not numeric', NULL),
        if(clean_status NOT IN ('new', 'paid', 'shipped', 'delivered', 'cancelled'),
           'status not recognized', NULL),
        if(clean_country IS NULL, 'country not recognized', NULL),
        if(clean_email IS NULL, 'customer email missing, not recoverable from the order', NULL),
        if(clean_status IS NULL, 'status not recognized', NULL),
        if(line_total IS NULL AND clean_quantity > 0 AND clean_price > 0,
           'line total out of range', NULL),
        if(order_id IS NULL, 'order id missing', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM staged
)
SELECT *, faults[1] AS reason FROM faulted
