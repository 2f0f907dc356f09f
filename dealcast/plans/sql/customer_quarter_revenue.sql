-- uses: first_closed_lines
WITH by_quarter AS (
    SELECT customer,
        (date_trunc('month', upload_date) - INTERVAL ((month(upload_date) + 1) % 3) MONTH)::DATE
            AS quarter_start,
        count(DISTINCT opportunity_name) AS deals, coalesce(sum(volume), 0) AS revenue
    FROM first_closed_lines WHERE stage = 'Won' GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY customer ORDER BY quarter_start) AS revenue_to_date
FROM by_quarter
