SELECT c.upload_date, date_trunc('month', w.upload_date)::DATE AS won_month,
    count(DISTINCT opportunity_name) AS deals, count(*) AS won_rows, sum(volume) AS actual_revenue
FROM (SELECT DISTINCT upload_date, opportunity_name FROM forecast_log) c
JOIN won_deals w USING (opportunity_name)
GROUP BY ALL
