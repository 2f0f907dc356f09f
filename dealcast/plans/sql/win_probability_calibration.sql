SELECT model_name, least(floor(win_probability * 10), 9) / 10 AS band_start, count(*) AS row_count,
    avg(win_probability) AS mean_probability, avg(label) AS win_rate,
    sum(volume * win_probability) AS weighted_volume, sum(volume * label) AS won_volume
FROM forecast_log
GROUP BY ALL
