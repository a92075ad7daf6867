-- DuckDB measures edits in bytes, so every character is first swapped for one byte. Characters
-- that no master SKU has can all share the same one.
WITH unknown AS (
    SELECT sku, count(*) AS row_count
    FROM sales_export ANTI JOIN product_master USING (sku)
    WHERE trim(sku, ' ') <> ''
    GROUP BY sku
), spelt AS (
    SELECT sku, is_known, string_split(upper(trim(sku, ' ')), '') AS letters
    FROM (SELECT sku, false AS is_known FROM unknown UNION ALL SELECT sku, true FROM product_master)
), with_alphabet AS (
    SELECT *, (SELECT list_distinct(flatten(list(letters))) FROM spelt WHERE is_known) AS alphabet
    FROM spelt
), coded AS (
    SELECT sku, is_known, array_to_string(
        [chr(1 + coalesce(list_position(alphabet, x), 0)) FOR x IN letters IF x <> ''], ''
    ) AS code
    FROM with_alphabet
), nearest AS (
    SELECT u.sku, m.sku AS match, levenshtein(u.code, m.code) AS edits
    FROM (FROM coded WHERE NOT is_known) AS u
    JOIN (FROM coded WHERE is_known) AS m ON levenshtein(u.code, m.code) <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY u.sku)
)
SELECT sku, row_count, min(match) AS suggested_sku, min(edits)::INTEGER AS distance,
       count(match) AS candidates
FROM unknown LEFT JOIN nearest USING (sku)
GROUP BY sku, row_count
