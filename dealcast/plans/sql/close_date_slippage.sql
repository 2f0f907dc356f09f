WITH guessed AS (
    SELECT opportunity_name, upload_date, upload_date + max(expected_closing) AS guess
    FROM snapshot_lines
    WHERE (stage IS NULL OR stage NOT IN ('Won', 'Lost')) AND expected_closing IS NOT NULL
    GROUP BY opportunity_name, upload_date
), steps AS (
    SELECT *, lag(guess) OVER (PARTITION BY opportunity_name ORDER BY upload_date) AS earlier
    FROM guessed
)
SELECT opportunity_name, count(*) AS guesses, arg_min(guess, upload_date) AS first_guess,
    arg_max(guess, upload_date) AS last_guess, count(*) FILTER (guess > earlier) AS pushed,
    count(*) FILTER (guess < earlier) AS pulled, (last_guess - first_guess)::INT AS slip_days
FROM steps
GROUP BY opportunity_name
