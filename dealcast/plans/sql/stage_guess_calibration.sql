-- uses: training_rows, deal_timing
SELECT stage, count(*) AS snapshots, count(DISTINCT t.opportunity_name) AS deals,
    c.stage_probability, avg(label) AS win_rate,
    count(DISTINCT t.opportunity_name) FILTER (label = 1) / count(DISTINCT t.opportunity_name)
        AS deal_win_rate,
    default_days, avg(expected_closing) AS mean_expected_closing,
    median(days_to_close::DOUBLE) AS median_days_to_close
FROM training_rows t JOIN deal_timing USING (snapshot_id) JOIN stage_catalog c USING (stage)
GROUP BY ALL
