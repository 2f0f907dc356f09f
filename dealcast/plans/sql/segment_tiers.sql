-- uses: tier_segments
SELECT opportunity_name, owner, industry, region,
    coalesce((
        SELECT arg_min(tier, precedence) FROM tier_segments t
        WHERE t.owner = d.owner OR t.industry = d.industry OR t.region = d.region
    ), 'none') AS tier
FROM deal_register d
