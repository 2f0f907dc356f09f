SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS code
FROM snapshot_lines UNPIVOT (level FOR column_name IN (
    opportunity_name, customer, industry, region, campaign, customer_type, owner, stage, last_stage
))
GROUP BY column_name, level
