WITH counts AS (
    SELECT column_name, level, count(*) AS row_count
    FROM deal_register UNPIVOT INCLUDE NULLS (level FOR column_name IN (
        opportunity_name, customer, region, industry, customer_type, owner, campaign, stage
    ))
    GROUP BY column_name, level
), ranked AS (
    SELECT *, count(level) OVER profiled AS levels,
        20 - count(*) FILTER (level IS NULL) OVER profiled AS room,
        row_number() OVER (profiled ORDER BY level IS NULL, row_count DESC, level) AS place
    FROM counts
    WINDOW profiled AS (PARTITION BY column_name)
), kinds AS (
    SELECT *, CASE WHEN level IS NULL THEN 'null'
        WHEN levels <= room OR place < room THEN 'level' ELSE 'other' END AS kind
    FROM ranked
)
SELECT column_name, kind, if(kind = 'level', level, NULL) AS level,
    sum(row_count)::BIGINT AS row_count
FROM kinds
GROUP BY ALL
