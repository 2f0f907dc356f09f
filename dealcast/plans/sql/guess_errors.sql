-- The errors of each upload's stage-weighted forecast: by owner, and overall with a null owner.
-- uses: opportunity_snapshots, training_rows
WITH forecasts AS (
    SELECT * REPLACE (unnest([owner, NULL]) AS owner) FROM training_rows
), entries AS (
    SELECT owner, upload_date, upload_date + expected_closing AS falls_on,
        volume * stage_probability AS guessed, 0 AS actual
    FROM forecasts
    UNION ALL
    SELECT f.owner, f.upload_date, w.upload_date, 0, w.volume
    FROM (SELECT DISTINCT owner, upload_date, opportunity_name FROM forecasts) f
    JOIN opportunity_snapshots w ON w.opportunity_name = f.opportunity_name AND w.stage = 'Won'
), by_month AS (
    SELECT owner, upload_date, year(falls_on) * 12 + month(falls_on) AS month_no,
        sum(guessed) AS guessed, sum(actual) AS actual
    FROM entries GROUP BY ALL
), by_quarter AS (
    SELECT owner, upload_date, (month_no - 2) // 3 AS quarter_no, count(*) AS months,
        sum(abs(guessed - actual)) AS missed, sum(guessed) AS guessed, sum(actual) AS actual
    FROM by_month GROUP BY ALL
)
SELECT owner, upload_date, sum(months)::BIGINT AS months,
    max(quarter_no) - min(quarter_no) + 1 AS quarters,
    sum(missed) / sum(months) AS monthly_mae,
    sum(abs(guessed - actual)) / (max(quarter_no) - min(quarter_no) + 1) AS quarterly_mae,
    sum(guessed) AS guessed, sum(actual) AS actual
FROM by_quarter
GROUP BY owner, upload_date
