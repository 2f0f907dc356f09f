-- uses: matched_export_rows
WITH cells AS (
    SELECT row_no,
        unnest(['Industry', 'Region', 'Campaign', 'Owner', 'Product']) AS column_name,
        unnest([industry, region, campaign, owner, product]) AS original
    FROM matched_export_rows
    WHERE upload_date IS NOT NULL
)
SELECT column_name,
    column_name || '_' || (row_number() OVER (PARTITION BY column_name ORDER BY min(row_no)) - 1)
        AS pseudonym,
    original, min(row_no) AS first_row_no
FROM cells
GROUP BY column_name, original
