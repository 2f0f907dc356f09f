-- uses: matched_export_rows, staged_export_lines, clean_crm_export
WITH matches AS (
    SELECT row_no, count(*) AS stages_found, count(upload_date) AS dated
    FROM matched_export_rows GROUP BY row_no
), outputs AS (
    SELECT row_no, count(*) AS output_rows FROM clean_crm_export GROUP BY row_no
)
SELECT row_no,
    CASE
        WHEN outputs.output_rows > 0 THEN 'kept'
        WHEN matches.stages_found IS NULL THEN 'no_stage'
        WHEN dated = 0 THEN 'bad_date'
        WHEN row_no NOT IN (SELECT row_no FROM staged_export_lines) THEN 'duplicate'
        WHEN op_opportunity NOT IN (SELECT opportunity_name FROM clean_crm_export)
            THEN 'never_opened'
        ELSE 'repeated_close'
    END AS fate,
    coalesce(matches.stages_found, 0) AS stages_found,
    coalesce(outputs.output_rows, 0) AS output_rows
FROM movement_export LEFT JOIN matches USING (row_no) LEFT JOIN outputs USING (row_no)
