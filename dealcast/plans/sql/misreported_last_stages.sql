WITH derived AS (
    SELECT row_no, opportunity_name, product, upload_date, stage,
        last_stage AS reported_last_stage,
        coalesce(lag(stage) OVER (
            PARTITION BY opportunity_name, product ORDER BY upload_date, row_no
        ), '1. Marketing') AS last_stage
    FROM snapshot_lines
)
SELECT * FROM derived WHERE last_stage IS DISTINCT FROM reported_last_stage
