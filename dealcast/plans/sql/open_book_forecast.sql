WITH book AS (
    SELECT *, date_trunc('month', upload_date + coalesce(expected_closing, default_days))::DATE
        AS month_start
    FROM snapshot_lines JOIN stage_catalog USING (stage)
    WHERE stage NOT IN ('Won', 'Lost')
        AND upload_date = (SELECT max(upload_date) FROM snapshot_lines)
)
SELECT owner, month_start,
    (month_start - INTERVAL ((month(month_start) + 1) % 3) MONTH)::DATE AS quarter_start,
    count(DISTINCT opportunity_name) AS deals, coalesce(sum(volume), 0) AS open_volume,
    coalesce(sum(volume * stage_probability), 0) AS guessed_revenue
FROM book
GROUP BY owner, month_start
