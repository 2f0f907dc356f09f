-- uses: confusion_matrix
WITH classes AS (
    SELECT model_name, (tn + tp) / (tn + fp + fn + tp) AS accuracy, unnest(['0', '1']) AS entry,
        unnest([tn / greatest(tn + fn, 1), tp / greatest(tp + fp, 1)]) AS p,
        unnest([tn / greatest(tn + fp, 1), tp / greatest(tp + fn, 1)]) AS r,
        unnest([tn + fp, tp + fn]) AS support
    FROM confusion_matrix WHERE scorer = 'model'
), scores AS (
    SELECT *, if(p + r > 0, 2 * p * r / (p + r), 0) AS f FROM classes
)
SELECT model_name, entry, p AS precision_score, r AS recall_score, f AS f1_score, support, accuracy
FROM scores
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy
FROM scores GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT, accuracy
FROM scores GROUP BY model_name, accuracy
