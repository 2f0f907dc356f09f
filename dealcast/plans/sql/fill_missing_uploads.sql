-- uses: merge_weekly_uploads
WITH spans AS (
    SELECT *, lead(upload_date) OVER (PARTITION BY opportunity_name, product ORDER BY upload_date)
        - upload_date AS gap
    FROM merge_weekly_uploads
), weeks AS (
    SELECT *, unnest(range(0, coalesce(gap, 1), 7))::INT AS later FROM spans
)
SELECT opportunity_name, product, upload_date + later AS upload_date, row_no AS source_row_no,
    stage, volume, later > 0 AS is_filled
FROM weeks
