-- uses: drop_repeated_closes
SELECT upload_date, stage, count(*) AS line_count, coalesce(sum(volume), 0) AS volume
FROM drop_repeated_closes
WHERE stage IS NOT NULL
GROUP BY ALL
