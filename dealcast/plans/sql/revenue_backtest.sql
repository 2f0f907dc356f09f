-- uses: monthly_revenue, fiscal_quarter_revenue
WITH by_month AS (
    SELECT model_name, upload_date, count(*) AS months,
        avg(abs(guessed - actual)) AS monthly_mae_guessed,
        avg(abs(weighted - actual)) AS monthly_mae_weighted,
        avg(abs(unweighted - actual)) AS monthly_mae_unweighted
    FROM monthly_revenue GROUP BY ALL
), by_quarter AS (
    SELECT model_name, upload_date, count(*) AS quarters,
        avg(abs(guessed - actual)) AS quarterly_mae_guessed,
        avg(abs(weighted - actual)) AS quarterly_mae_weighted,
        avg(abs(unweighted - actual)) AS quarterly_mae_unweighted
    FROM fiscal_quarter_revenue GROUP BY ALL
)
SELECT model_name, upload_date, months, quarters, COLUMNS('_mae_')
FROM by_month JOIN by_quarter USING (model_name, upload_date)
