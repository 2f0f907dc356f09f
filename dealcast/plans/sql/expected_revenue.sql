SELECT model_name, opportunity_name, upload_date, upload_date + expected_closing AS guessed_close,
    greatest(round_even(raw_days, 0), 0)::INT AS predicted_days,
    upload_date + predicted_days AS predicted_close,
    volume * coalesce(stage_probability, 0) AS guessed_revenue,
    volume * win_probability AS weighted_revenue,
    if(win_probability >= 0.5, volume, 0) AS unweighted_revenue
FROM forecast_log LEFT JOIN stage_catalog USING (stage)
