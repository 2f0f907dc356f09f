-- uses: guess_errors
SELECT owner, count(*) AS uploads, avg(monthly_mae) AS monthly_mae,
    avg(quarterly_mae) AS quarterly_mae, avg(guessed) AS mean_guessed, avg(actual) AS mean_actual
FROM guess_errors
WHERE owner IS NOT NULL
GROUP BY owner
