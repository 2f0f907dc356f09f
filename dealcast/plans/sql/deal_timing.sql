-- uses: opportunity_snapshots
WITH lives AS (
    SELECT *, stage_simple = 'Open' AS is_open,
        min(upload_date) OVER deal AS first_day, max(upload_date) OVER deal AS last_day,
        max(if(stage_simple = 'Open', NULL, upload_date)) OVER deal AS last_close,
        bool_or(stage = 'Won') OVER deal AS won, bool_or(stage = 'Lost') OVER deal AS lost
    FROM opportunity_snapshots
    WINDOW deal AS (PARTITION BY opportunity_name)
)
SELECT snapshot_id, opportunity_name, upload_date, stage_simple,
    (upload_date - created)::INT AS age_days,
    (upload_date - if(is_open, last_day, first_day))::INT AS offset_days,
    if(is_open, last_day - upload_date, NULL)::INT AS days_to_close,
    if(is_open, last_day - upload_date + 7 + if(last_close = last_day, last_day - first_day, 0),
        NULL)::INT AS time_diff_to_close,
    CASE WHEN NOT is_open THEN 'none' WHEN won THEN 'Won' WHEN lost THEN 'Lost' ELSE 'Open' END
        AS future_stage
FROM lives
