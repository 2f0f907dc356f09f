SELECT DISTINCT row_no, op_opportunity, dt_date, product_code, line_value,
    coalesce(a.stage, sg_stage) AS stage
FROM movement_export
JOIN stage_export USING (op_opportunity, dt_date)
LEFT JOIN stage_aliases a ON a.raw_label = sg_stage
