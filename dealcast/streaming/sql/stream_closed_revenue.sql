-- uses: first_closed_lines
SELECT date_trunc('month', upload_date)::DATE AS month_start, stage, count(*) AS line_count,
    coalesce(sum(volume), 0) AS volume
FROM first_closed_lines
GROUP BY ALL
