-- The training set without its random split.
-- uses: opportunity_snapshots, deal_timing
SELECT s.snapshot_id, s.opportunity_name, s.upload_date, customer, industry, region, campaign,
    customer_type, owner, stage, last_stage, expected_closing, volume, products, age_days,
    stage_probability, (future_stage = 'Won')::INT AS label, time_diff_to_close
FROM opportunity_snapshots s
JOIN (SELECT DISTINCT * FROM deal_timing) USING (snapshot_id, stage_simple)
JOIN stage_catalog USING (stage)
WHERE future_stage IN ('Won', 'Lost')
