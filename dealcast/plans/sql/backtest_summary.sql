-- uses: revenue_backtest
SELECT model_name, count(*) AS uploads, avg(COLUMNS('_mae_'))
FROM revenue_backtest
GROUP BY model_name
