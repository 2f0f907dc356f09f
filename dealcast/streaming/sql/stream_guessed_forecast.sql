-- uses: merge_weekly_uploads
WITH standing AS (
    SELECT *, date_trunc('month', upload_date + expected_closing) AS closing_month
    FROM merge_weekly_uploads JOIN stage_catalog USING (stage)
    WHERE stage NOT IN ('Won', 'Lost') AND expected_closing IS NOT NULL
)
SELECT upload_date,
    (closing_month - INTERVAL ((month(closing_month) + 1) % 3) MONTH)::DATE AS quarter_start,
    count(*) AS line_count, coalesce(sum(volume * stage_probability), 0) AS guessed_revenue
FROM standing
GROUP BY ALL
