-- uses: scorer_rows
WITH points AS (
    SELECT DISTINCT model_name, scorer, score AS threshold,
        (sum(1 - label) OVER higher)::BIGINT AS false_positives,
        (sum(label) OVER higher)::BIGINT AS true_positives
    FROM scorer_rows
    WINDOW higher AS (PARTITION BY model_name, scorer ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT model_name, scorer, NULL, 0, 0 FROM scorer_rows
)
SELECT *, false_positives / nullif(max(false_positives) OVER curve, 0) AS fpr,
    true_positives / nullif(max(true_positives) OVER curve, 0) AS tpr
FROM points
WINDOW curve AS (PARTITION BY model_name, scorer)
