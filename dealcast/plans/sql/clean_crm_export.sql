-- uses: staged_export_lines, pseudonym_dictionary
WITH flagged AS (
    SELECT *, coalesce(stage IN ('Won', 'Lost'), false) AS closed FROM staged_export_lines
), kept AS (
    SELECT * FROM flagged
    QUALIFY bool_or(NOT closed) OVER (PARTITION BY opportunity_name)
        AND (NOT closed OR row_number() OVER (
            PARTITION BY opportunity_name, product, closed ORDER BY upload_date, row_no, stage) = 1)
)
SELECT row_no, upload_date, opportunity_name, i.pseudonym AS industry, r.pseudonym AS region,
    customer, c.pseudonym AS campaign, customer_type, o.pseudonym AS owner, stage,
    p.pseudonym AS product, price, amount, volume,
    if(closed, 0, expected_closing) AS expected_closing, created,
    coalesce(lag(stage) OVER (
        PARTITION BY opportunity_name, k.product ORDER BY upload_date, row_no, stage NULLS FIRST
    ), '1. Marketing') AS last_stage
FROM kept k
JOIN pseudonym_dictionary i
    ON i.column_name = 'Industry' AND i.original IS NOT DISTINCT FROM k.industry
JOIN pseudonym_dictionary r ON r.column_name = 'Region' AND r.original IS NOT DISTINCT FROM k.region
JOIN pseudonym_dictionary c
    ON c.column_name = 'Campaign' AND c.original IS NOT DISTINCT FROM k.campaign
JOIN pseudonym_dictionary o ON o.column_name = 'Owner' AND o.original IS NOT DISTINCT FROM k.owner
JOIN pseudonym_dictionary p
    ON p.column_name = 'Product' AND p.original IS NOT DISTINCT FROM k.product
