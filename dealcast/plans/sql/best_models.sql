-- uses: roc_auc, backtest_summary
WITH figures AS (
    SELECT split_part(model_name, '_', 1) AS family,
        unnest(['auc', 'weighted', 'unweighted']) AS criterion, model_name,
        unnest([auc, quarterly_mae_weighted, quarterly_mae_unweighted]) AS best_value,
        quarterly_mae_guessed
    FROM roc_auc JOIN backtest_summary USING (model_name)
), contests AS (
    SELECT *, if(criterion = 'auc', max(best_value) OVER contest, min(best_value) OVER contest)
        AS record
    FROM figures
    WINDOW contest AS (PARTITION BY family, criterion)
)
SELECT * EXCLUDE (record) FROM contests
WHERE abs(best_value - record) <= 1e-9 * abs(record)
QUALIFY model_name = min(model_name) OVER (PARTITION BY family, criterion)
