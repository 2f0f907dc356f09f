-- uses: training_rows
WITH ranked AS (
    SELECT *, (stage_probability >= 0.5)::INT AS guess,
        rank() OVER (ORDER BY stage_probability)
            + (count(*) OVER (PARTITION BY stage_probability) - 1) / 2 AS mid_rank
    FROM training_rows
), cells AS (
    SELECT count(*) FILTER (label = 0 AND guess = 0) AS tn,
        count(*) FILTER (label = 0 AND guess = 1) AS fp,
        count(*) FILTER (label = 1 AND guess = 0) AS fn,
        count(*) FILTER (label = 1 AND guess = 1) AS tp,
        sum(mid_rank * label) AS rank_sum,
        avg(abs(expected_closing - time_diff_to_close)) AS guessed_days_mae
    FROM ranked
)
SELECT tn, fp, fn, tp,
    (tn + tp) / greatest(tn + fp + fn + tp, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision_won,
    tp / greatest(tp + fn, 1) AS recall_won,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_won,
    tn / greatest(tn + fn, 1) AS precision_lost,
    tn / greatest(tn + fp, 1) AS recall_lost,
    2 * tn / greatest(2 * tn + fp + fn, 1) AS f1_lost,
    (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc,
    guessed_days_mae
FROM cells
