-- uses: classification_report, roc_auc, close_time_mae, backtest_summary
WITH figures AS (
    SELECT * FROM (SELECT DISTINCT model_name, accuracy FROM classification_report)
    JOIN roc_auc USING (model_name)
    JOIN close_time_mae USING (model_name)
    JOIN backtest_summary USING (model_name)
)
SELECT model_name, metric, metric_value
FROM figures UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (
    accuracy, auc, guess_auc, guessed_days_mae, predicted_days_mae,
    monthly_mae_guessed, monthly_mae_weighted, monthly_mae_unweighted,
    quarterly_mae_guessed, quarterly_mae_weighted, quarterly_mae_unweighted
))
