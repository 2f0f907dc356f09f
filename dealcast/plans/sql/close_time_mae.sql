SELECT model_name, count(*) AS row_count,
    avg(abs(time_diff_to_close - expected_closing)) AS guessed_days_mae,
    avg(abs(time_diff_to_close - greatest(round_even(raw_days, 0), 0))) AS predicted_days_mae
FROM forecast_log
GROUP BY model_name
