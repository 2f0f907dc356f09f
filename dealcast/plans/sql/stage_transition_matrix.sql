-- uses: tier_segments
WITH moved AS (
    SELECT DISTINCT opportunity_name, upload_date, last_stage AS from_stage, stage AS to_stage,
        coalesce((
            SELECT arg_min(tier, precedence) FROM tier_segments t
            WHERE t.owner = l.owner OR t.industry = l.industry OR t.region = l.region
        ), 'none') AS tier
    FROM snapshot_lines l
    WHERE stage IN (SELECT stage FROM stage_catalog)
        AND last_stage IN (SELECT stage FROM stage_catalog) AND last_stage NOT IN ('Won', 'Lost')
)
SELECT tier, from_stage, to_stage, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY tier, from_stage) AS share
FROM moved
GROUP BY tier, from_stage, to_stage
