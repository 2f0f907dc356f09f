-- Every snapshot's features under the levels and bounds of the training rows, by kind.
-- uses: opportunity_snapshots, training_rows
WITH snapshots AS (
    SELECT *, snapshot_id IN (SELECT snapshot_id FROM training_rows) AS trained
    FROM opportunity_snapshots
), numbers AS (
    SELECT snapshot_id, trained, unnest(['expected_closing', 'volume', 'age_days']) AS feature,
        unnest([expected_closing, volume, upload_date - created]) AS raw
    FROM snapshots
    UNION ALL
    SELECT snapshot_id, trained, 'product=' || product,
        len(list_filter(products, lambda held: held = product))
    FROM (
        SELECT *, unnest((SELECT list_distinct(flatten(list(products))) FROM training_rows))
            AS product
        FROM snapshots
    )
), bounds AS (
    SELECT feature, min(raw) AS low, max(raw) AS high FROM numbers WHERE trained GROUP BY feature
), categories AS (
    SELECT snapshot_id, trained,
        unnest(['customer', 'industry', 'region', 'campaign', 'customer_type', 'owner', 'stage',
            'last_stage']) AS category,
        unnest([customer, industry, region, campaign, customer_type, owner, stage, last_stage])
            AS level
    FROM snapshots
), codes AS (
    SELECT category, level, row_number() OVER (PARTITION BY category ORDER BY level) - 1 AS code,
        count(*) OVER (PARTITION BY category) - 1 AS highest
    FROM categories WHERE trained GROUP BY category, level
)
SELECT snapshot_id, 'number' AS kind, feature, (raw - low) / (high - low) AS feature_value
FROM numbers JOIN bounds USING (feature) WHERE high > low AND raw <> low
UNION ALL
SELECT snapshot_id, unnest(['indicator', 'code']), unnest([category || '=' || level, category]),
    unnest([1, code / highest])
FROM categories JOIN codes USING (category, level) WHERE code > 0
