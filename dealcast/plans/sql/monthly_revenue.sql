-- uses: expected_revenue
WITH entries AS (
    SELECT model_name, upload_date, guessed_close AS falls_on, guessed_revenue AS guessed,
        0 AS weighted, 0 AS unweighted, 0 AS actual
    FROM expected_revenue
    UNION ALL
    SELECT model_name, upload_date, predicted_close, 0, weighted_revenue, unweighted_revenue, 0
    FROM expected_revenue
    UNION ALL
    SELECT model_name, c.upload_date, w.upload_date, 0, 0, 0, volume
    FROM (SELECT DISTINCT model_name, upload_date, opportunity_name FROM forecast_log) c
    JOIN won_deals w USING (opportunity_name)
)
SELECT model_name, upload_date, date_trunc('month', falls_on)::DATE AS month_start,
    sum(guessed) AS guessed, sum(weighted) AS weighted, sum(unweighted) AS unweighted,
    sum(actual) AS actual
FROM entries
GROUP BY ALL
