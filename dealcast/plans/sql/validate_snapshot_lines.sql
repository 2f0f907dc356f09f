WITH verdicts AS (
    SELECT row_no, opportunity_name, upload_date, [
        if(industry IS NULL OR region IS NULL OR customer IS NULL OR campaign IS NULL
            OR customer_type IS NULL OR owner IS NULL OR stage IS NULL OR last_stage IS NULL
            OR expected_closing IS NULL OR created IS NULL, 'missing_attribute', NULL),
        if(product IS NULL OR price IS NULL OR amount IS NULL OR volume IS NULL,
            'missing_figure', NULL),
        if(stage NOT IN (SELECT stage FROM stage_catalog), 'unknown_stage', NULL),
        if(abs(volume - price * amount) > 0.005, 'volume_mismatch', NULL),
        if(created > upload_date, 'created_after_upload', NULL),
        if(row_no > min(row_no) OVER (PARTITION BY opportunity_name, upload_date, product),
            'repeated_key', NULL)
    ] AS broken
    FROM snapshot_lines
)
SELECT * FROM (
    SELECT row_no, unnest(broken) AS rule_name, opportunity_name, upload_date FROM verdicts
)
WHERE rule_name IS NOT NULL
