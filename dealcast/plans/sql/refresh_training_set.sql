-- uses: opportunity_snapshots, training_rows
WITH earlier AS (
    SELECT snapshot_id, upload_date,
        min(upload_date) OVER deal AS first_day, max(upload_date) OVER deal AS last_day,
        max(if(stage_simple = 'Open', NULL, upload_date)) OVER deal AS last_close,
        bool_or(stage = 'Won') OVER deal AS won
    FROM opportunity_snapshots
    WHERE upload_date <= (SELECT max(upload_date) - 28 FROM snapshot_lines)
    WINDOW deal AS (PARTITION BY opportunity_name)
), stored AS (
    SELECT snapshot_id, won::INT AS old_label,
        (last_day - upload_date + 7 + if(last_close = last_day, last_day - first_day, 0))::INT
            AS old_target
    FROM earlier WHERE last_close IS NOT NULL
)
SELECT snapshot_id, opportunity_name, upload_date,
    if(old_label IS NULL, 'insert', 'update') AS change_type,
    old_label, label, old_target, time_diff_to_close
FROM training_rows LEFT JOIN stored USING (snapshot_id)
WHERE old_label IS NULL OR old_label <> label OR old_target <> time_diff_to_close
