-- Each logged row as the model and as the stage guess scored and called it.
SELECT model_name, 'model' AS scorer, label, win_probability AS score,
    (win_probability > 0.5)::INT AS called
FROM forecast_log
UNION ALL
SELECT model_name, 'guess', label, coalesce(stage_probability, 0),
    (coalesce(stage_probability, 0) >= 0.5)::INT
FROM forecast_log LEFT JOIN stage_catalog USING (stage)
