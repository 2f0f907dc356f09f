"""Jobs that evaluate each model's logged forecasts against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealcast.functions.dates import fiscal_quarter_start
from dealcast.functions.scores import predicted_class, round_clamp_days
from dealcast.operators import backtest, metrics, selection
from dealcast.schema import DEAL_KEY
from dealcast.sources.outputs import OutputFolder, write_report
from dealcast.sources.tables import read_table

__all__ = [
    "confusion_matrix",
    "classification_report",
    "roc_curve",
    "roc_auc",
    "approx_auc_by_quarter",
    "win_probability_calibration",
    "close_time_mae",
    "expected_revenue",
    "cohort_actuals",
    "monthly_revenue",
    "fiscal_quarter_revenue",
    "forecast_error_by_horizon",
    "revenue_backtest",
    "backtest_summary",
    "best_models",
    "write_metrics_report",
]

_MODEL_KEY = ["model_name"]
_SCORER_KEY = ["model_name", "scorer"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def _read_won_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "won_deals")


def _load_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_table(spark, data_dir, "stage_catalog")
    return backtest.scores_from_log(_log(spark, data_dir), catalog)


def _evaluate_models(scored: DataFrame, won: DataFrame) -> DataFrame:
    return selection.model_results(
        scored, backtest.revenue_backtest(scored, won, _MODEL_KEY), _MODEL_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and the stage-probability baseline."""
    predictions = metrics.unpivot_by_scorer(
        _load_logged_scores(spark, data_dir), _MODEL_KEY
    )
    return metrics.confusion_matrix(predictions, _SCORER_KEY, col("call"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 by class, with their averages and accuracy."""
    confusion = metrics.confusion_matrix(
        _log(spark, data_dir), _MODEL_KEY, predicted_class()
    )
    return metrics.classification_report(confusion, _MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full ROC curves for each model and the stage baseline on the same rows."""
    return metrics.roc_curve(
        metrics.unpivot_by_scorer(_load_logged_scores(spark, data_dir), _MODEL_KEY),
        _SCORER_KEY,
        "score",
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and the stage baseline."""
    return metrics.auc_vs_baseline(_load_logged_scores(spark, data_dir), _MODEL_KEY)


def approx_auc_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate AUC by fiscal quarter, for low-cost monitoring."""
    log = _log(spark, data_dir).withColumn(
        "quarter_start", fiscal_quarter_start("upload_date")
    )
    return metrics.approx_auc(log, [*_MODEL_KEY, "quarter_start"], "win_probability")


def win_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of each model's win probabilities, which weight revenue."""
    return metrics.calibration(_log(spark, data_dir), _MODEL_KEY)


def close_time_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's days-to-close MAE with that of the sales team's estimates."""
    log = _log(spark, data_dir).withColumn(
        "predicted_days", round_clamp_days("raw_days")
    )
    return metrics.close_time_mae(log, _MODEL_KEY)


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored snapshot's baseline and predicted close dates and revenue by method."""
    return backtest.expected_revenue(_load_logged_scores(spark, data_dir)).select(
        *_MODEL_KEY,
        DEAL_KEY,
        "upload_date",
        "guessed_close",
        "predicted_days",
        "predicted_close",
        *[f"{method}_revenue" for method in backtest.METHODS],
    )


def cohort_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual monthly revenue for the cohort of deals scored on each forecast date."""
    return backtest.cohort_actuals(
        _log(spark, data_dir), _read_won_deals(spark, data_dir)
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline, weighted, unweighted and actual revenue by month for every forecast."""
    expected = backtest.expected_revenue(_load_logged_scores(spark, data_dir))
    return backtest.monthly_revenue(
        expected, _read_won_deals(spark, data_dir), _MODEL_KEY
    )


def fiscal_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast and actual revenue by fiscal quarter, for a year ending in January."""
    return backtest.fiscal_quarter_revenue(monthly_revenue(spark, data_dir), _MODEL_KEY)


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's revenue error by forecast horizon in months."""
    return backtest.error_by_horizon(monthly_revenue(spark, data_dir), _MODEL_KEY)


def revenue_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the monthly and quarterly revenue errors of each model at each upload.

    Writes these ``errors`` and each model's six ``mean_errors``.
    """
    folder = OutputFolder(spark, output)
    errors = backtest.revenue_backtest(
        _load_logged_scores(spark, data_dir),
        _read_won_deals(spark, data_dir),
        _MODEL_KEY,
    )
    stored = folder.write("errors", errors)
    folder.write(
        "mean_errors",
        backtest.backtest_summary(stored, _MODEL_KEY, backtest.error_columns()),
    )
    return stored


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's backtest as six mean revenue errors."""
    errors = backtest.revenue_backtest(
        _load_logged_scores(spark, data_dir),
        _read_won_deals(spark, data_dir),
        _MODEL_KEY,
    )
    return backtest.backtest_summary(errors, _MODEL_KEY, backtest.error_columns())


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model in each family by AUC and by both quarterly revenue errors."""
    return selection.best_models(
        _evaluate_models(
            _load_logged_scores(spark, data_dir), _read_won_deals(spark, data_dir)
        )
    )


def write_metrics_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's eleven evaluation metrics to ``metrics``, and return the full report.

    Metrics from earlier runs are preserved for models that are not in this log.
    """
    scored = _load_logged_scores(spark, data_dir)
    confusion = metrics.confusion_matrix(scored, _MODEL_KEY, predicted_class())
    wide_metrics = (
        _evaluate_models(scored, _read_won_deals(spark, data_dir))
        .join(confusion.withColumn("accuracy", metrics.accuracy()), _MODEL_KEY)
        .join(metrics.close_time_mae(scored, _MODEL_KEY), _MODEL_KEY)
    )
    metric_names = [
        "accuracy",
        "auc",
        "guess_auc",
        "guessed_days_mae",
        "predicted_days_mae",
    ]
    long_metrics = wide_metrics.unpivot(
        _MODEL_KEY, metric_names + backtest.error_columns(), "metric", "metric_value"
    )
    return write_report(
        long_metrics, OutputFolder(spark, output).path("metrics"), "model_name"
    )
