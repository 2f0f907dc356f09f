-- uses: scorer_rows
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, scorer ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, scorer, score) - 1) / 2 AS mid_rank
    FROM scorer_rows
), areas AS (
    SELECT model_name, scorer, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS area
    FROM ranked GROUP BY model_name, scorer
)
SELECT model_name, positives, negatives, max(area) FILTER (scorer = 'model') AS auc,
    max(area) FILTER (scorer = 'guess') AS guess_auc
FROM areas
GROUP BY ALL
