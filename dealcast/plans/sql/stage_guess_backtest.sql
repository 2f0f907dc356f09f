-- uses: guess_errors
SELECT upload_date, months, quarters, monthly_mae, quarterly_mae
FROM guess_errors
WHERE owner IS NULL
