-- uses: drop_repeated_closes
WITH cells AS (
    SELECT DISTINCT upload_date,
        unnest((SELECT list_distinct(list(stage)) FROM drop_repeated_closes)) AS stage
    FROM drop_repeated_closes
)
SELECT upload_date, stage, count(row_no) AS line_count
FROM cells LEFT JOIN drop_repeated_closes USING (upload_date, stage)
GROUP BY ALL
