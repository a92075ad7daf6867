SELECT src_row, ordered_at, line_total,
       if(ordered_at > TIMESTAMP '2027-01-01 00:00:00', faults[1], faults[2]) AS new_reason
FROM {{judged_export}}
WHERE reason = 'order date in the future'
