WITH outcomes AS (
    SELECT opportunity_name, bool_or(stage = 'Won') AS is_won,
        min(upload_date) FILTER (stage IN ('Won', 'Lost')) - min(upload_date) AS duration,
        first([owner, industry, region, campaign, customer_type, customer]
            ORDER BY upload_date, row_no) AS segments
    FROM snapshot_lines
    GROUP BY opportunity_name
    HAVING count(*) FILTER (stage IN ('Won', 'Lost')) BETWEEN 1 AND count(*) - 1
), cells AS (
    SELECT is_won, duration, unnest(segments) AS segment,
        unnest(['owner', 'industry', 'region', 'campaign', 'customer_type', 'customer'])
            AS dimension
    FROM outcomes
)
SELECT dimension, segment, count(*) AS deals, count(*) FILTER (is_won) AS won,
    avg(is_won::INT) AS win_rate, avg(duration) AS mean_days
FROM cells
GROUP BY dimension, segment
