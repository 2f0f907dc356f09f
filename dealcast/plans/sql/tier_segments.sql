-- The owners, industries and regions of each tier; the lowest precedence that matches wins.
WITH tiers (precedence, tier, owners, markets) AS (
    VALUES (1, 'worst', [6, 7, 8, 9, 10], [4, 5, 6]),
        (2, 'normal', [11, 12, 13, 14, 15], [7, 8, 9, 10]),
        (3, 'best', [1, 2, 3, 5], [1, 2, 3])
)
SELECT precedence, tier, 'Owner_' || unnest(owners) AS owner,
    'Industry_' || unnest(markets) AS industry, 'Region_' || unnest(markets) AS region
FROM tiers
