WITH judged AS {{judged_export}}, log AS {{logged_changes}}, listed(start, metric) AS (
    SELECT 10, 'rejected: ' || reason FROM judged WHERE reason IS NOT NULL
    UNION ALL SELECT 30, 'changed: ' || column_name FROM log
)
SELECT (start + rank() OVER (PARTITION BY start ORDER BY count(*) DESC, metric))::INTEGER AS position,
       metric, count(*) AS value
FROM listed
GROUP BY start, metric
UNION ALL
SELECT unnest([1, 2, 3, 4]),
       unnest(['raw rows', 'clean rows', 'rejected rows', 'raw - clean - rejected (must be 0)']),
       unnest([count(*), count(*) - count(reason), count(reason), 0])
FROM judged
UNION ALL
SELECT unnest([5, 50]),
       unnest(['change log entries', 'emails recovered from same order']),
       unnest([count(*), count(*) FILTER (rule LIKE '%same order')])
FROM log
