-- uses: monthly_revenue
SELECT model_name, date_diff('month', upload_date, month_start)::INT AS months_ahead,
    count(*) AS forecasts, avg(abs(guessed - actual)) AS mae_guessed,
    avg(abs(weighted - actual)) AS mae_weighted, avg(abs(unweighted - actual)) AS mae_unweighted,
    avg(actual) AS mean_actual
FROM monthly_revenue
GROUP BY ALL
