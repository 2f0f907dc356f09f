"""Revenue forecasts by month and fiscal quarter, backtested against actual won revenue.

A forecast is the set of predictions from one model or owner on one upload date. ``by`` lists the
columns that identify a forecast within a date, so all forecasts are evaluated in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from dealcast.functions.dates import (
    FISCAL_YEAR_END_MONTH,
    fiscal_quarter,
    fiscal_quarter_start,
    fiscal_year,
    month_start,
    calendar_months_between,
)
from dealcast.functions.scores import WIN_THRESHOLD, round_clamp_days
from dealcast.operators.joins import attach
from dealcast.schema import DEAL_KEY

BASELINE_METHODS = ("guessed",)
METHODS = ("guessed", "weighted", "unweighted")

# The expected close date column for each forecast method.
_CLOSE_DATE_COLUMNS = {
    "guessed": "guessed_close",
    "weighted": "predicted_close",
    "unweighted": "predicted_close",
}


def error_columns(methods: Sequence[str] = METHODS) -> list[str]:
    """Return the MAE column names for ``methods``, monthly first and then quarterly."""
    return [
        f"{period}_mae_{method}"
        for period in ("monthly", "quarterly")
        for method in methods
    ]


def scores_from_log(log_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add integer predicted days and the stage probability (0 if unlisted) to a forecast log."""
    joined_df = log_df.join(
        catalog_df.select("stage", "stage_probability"), "stage", "left"
    )
    return joined_df.withColumns(
        {
            "stage_probability": zeroifnull("stage_probability"),
            "predicted_days": round_clamp_days("raw_days"),
        }
    )


def guessed_revenue(df: DataFrame) -> DataFrame:
    """Add the sales team's baseline: ``guessed_close`` and stage-weighted ``guessed_revenue``."""
    return df.withColumns(
        {
            "guessed_close": date_add("upload_date", "expected_closing"),
            "guessed_revenue": col("volume") * col("stage_probability"),
        }
    )


def with_predicted_revenue(scored: DataFrame) -> DataFrame:
    """Add the model's ``predicted_close`` and two revenue estimates.

    ``weighted_revenue`` is volume times win probability. ``unweighted_revenue`` is the full volume
    if the probability is at least ``WIN_THRESHOLD``, and 0 otherwise.
    """
    volume = col("volume")
    win_probability = col("win_probability")
    return scored.withColumns(
        {
            "predicted_close": date_add("upload_date", "predicted_days"),
            "weighted_revenue": volume * win_probability,
            "unweighted_revenue": when(
                win_probability >= WIN_THRESHOLD, volume
            ).otherwise(0.0),
        }
    )


def expected_revenue(scored: DataFrame) -> DataFrame:
    """Add close dates and revenue estimates for both the baseline and the model."""
    return with_predicted_revenue(guessed_revenue(scored))


def _cohort_wins(scored: DataFrame, won: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each forecast's deduplicated deals to their pre-aggregated wins, avoiding fan-out."""
    wins_df = won.groupBy(DEAL_KEY, month_start("upload_date").alias("won_month")).agg(
        count("*").alias("won_rows"), F.sum("volume").alias("actual")
    )
    return (
        scored.select(*by, "upload_date", DEAL_KEY).distinct().join(wins_df, DEAL_KEY)
    )


def _shared_wins(scored: DataFrame, won: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum monthly won revenue for the deals scored on each date and join it to its forecasts."""
    by_month = _cohort_wins(scored, won, []).groupBy("upload_date", "won_month")
    forecasts_df = scored.select(*by, "upload_date").distinct()
    return attach(
        forecasts_df,
        by_month.agg(F.sum("actual").alias("actual")),
        ["upload_date"],
        "inner",
    )


def cohort_actuals(
    scored: DataFrame, won: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum monthly won revenue for the deals scored by each forecast."""
    by_month = _cohort_wins(scored, won, by).groupBy(*by, "upload_date", "won_month")
    return by_month.agg(
        count("*").alias("deals"),
        F.sum("won_rows").alias("won_rows"),
        F.sum("actual").alias("actual_revenue"),
    )


def monthly_revenue(
    expected_df: DataFrame,
    won: DataFrame,
    by: Sequence[str],
    methods: Sequence[str] = METHODS,
    same_deals: bool = False,
) -> DataFrame:
    """Aggregate each method's revenue and the ``actual`` revenue by forecast and close month.

    ``expected_df`` has the dates and revenues added by ``expected_revenue``. A month has a row if
    any series has data for it, with missing series filled with 0. Set ``same_deals`` if all
    forecasts for a date score the same deals, as in a grid search, to look up their wins once.
    """

    def build_entry(date_col: str) -> Column:
        amounts = [
            (
                col(f"{method}_revenue")
                if _CLOSE_DATE_COLUMNS[method] == date_col
                else lit(0.0)
            ).alias(method)
            for method in methods
        ]
        return struct(month_start(date_col).alias("month_start"), *amounts)

    entries = [
        build_entry(date_col)
        for date_col in sorted({_CLOSE_DATE_COLUMNS[method] for method in methods})
    ]
    forecast_df = expected_df.select(*by, "upload_date", inline(array(*entries)))
    wins_df = (_shared_wins if same_deals else _cohort_wins)(expected_df, won, by)
    actual_df = wins_df.select(
        *by, "upload_date", col("won_month").alias("month_start"), "actual"
    )
    return align_period_series(
        [forecast_df, actual_df], [*by, "upload_date", "month_start"]
    )


def align_period_series(series: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the series and sum them into one row per key, filling missing values with 0."""
    union_df, *remaining_dfs = series
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in value_cols]
    )


def fiscal_quarter_revenue(
    monthly_df: DataFrame,
    by: Sequence[str],
    methods: Sequence[str] = METHODS,
    year_end_month: int = FISCAL_YEAR_END_MONTH,
) -> DataFrame:
    """Roll up each forecast's monthly revenue to fiscal quarters, filling gaps with 0."""
    forecast_keys = [*by, "upload_date"]
    revenue_cols = [*methods, "actual"]
    quarter = col("filled")
    quarterly_df = monthly_df.groupBy(
        *forecast_keys,
        fiscal_quarter_start("month_start", year_end_month).alias("filled"),
    ).agg(*[F.sum(name).alias(name) for name in revenue_cols])
    next_quarter = lead(quarter).over(
        Window.partitionBy(*forecast_keys).orderBy(quarter)
    )
    spans_df = quarterly_df.withColumn(
        "last", coalesce(add_months(next_quarter, -3), quarter)
    )
    quarter_starts = explode(sequence(quarter, "last", expr("interval 3 months")))
    start = col("quarter_start")
    return spans_df.withColumn("quarter_start", quarter_starts).select(
        *forecast_keys,
        start,
        fiscal_year(start, year_end_month).alias("fiscal_year"),
        fiscal_quarter(start, year_end_month).alias("fiscal_quarter"),
        *[
            when(start == quarter, col(name)).otherwise(0.0).alias(name)
            for name in revenue_cols
        ],
    )


def revenue_errors(
    monthly_df: DataFrame,
    by: Sequence[str],
    methods: Sequence[str] = METHODS,
    year_end_month: int = FISCAL_YEAR_END_MONTH,
) -> DataFrame:
    """Compute each forecast's monthly and quarterly mean absolute error (MAE) and revenue totals.

    Monthly MAE averages over the ``months`` that have a row. Quarterly MAE averages over all
    ``quarters`` from first to last; empty quarters add no error, so they only need to be counted.
    """
    forecast_keys = [*by, "upload_date"]
    revenue_cols = [*methods, "actual"]
    abs_errors = {method: F.abs(col(method) - col("actual")) for method in methods}
    quarterly_df = monthly_df.groupBy(
        *forecast_keys,
        fiscal_quarter_start("month_start", year_end_month).alias("quarter"),
    ).agg(
        count("*").alias("months"),
        *[F.sum(error).alias(f"miss_{method}") for method, error in abs_errors.items()],
        *[F.sum(name).alias(name) for name in revenue_cols],
    )
    num_months = F.sum("months")
    num_quarters = (
        calendar_months_between(F.min("quarter"), F.max("quarter")) / 3 + 1
    ).cast("long")
    return quarterly_df.groupBy(*forecast_keys).agg(
        num_months.alias("months"),
        num_quarters.alias("quarters"),
        *[
            (F.sum(f"miss_{name}") / num_months).alias(f"monthly_mae_{name}")
            for name in methods
        ],
        *[
            (F.sum(abs_errors[name]) / num_quarters).alias(f"quarterly_mae_{name}")
            for name in methods
        ],
        *[F.sum(name).alias(f"total_{name}") for name in revenue_cols],
    )


def revenue_backtest(
    scored: DataFrame, won: DataFrame, by: Sequence[str], same_deals: bool = False
) -> DataFrame:
    """Compute each forecast's monthly and quarterly MAE per method from scored snapshots.

    See ``monthly_revenue`` for ``same_deals``.
    """
    monthly_df = monthly_revenue(
        expected_revenue(scored), won, by, same_deals=same_deals
    )
    errors_df = revenue_errors(monthly_df, by)
    return errors_df.select(*by, "upload_date", "months", "quarters", *error_columns())


def backtest_baseline(
    train_df: DataFrame, won: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the errors and totals of each stage-weighted baseline forecast from training rows."""
    errors_df = revenue_errors(
        monthly_revenue(guessed_revenue(train_df), won, by, BASELINE_METHODS),
        by,
        BASELINE_METHODS,
    )
    return errors_df.withColumnsRenamed(
        {"monthly_mae_guessed": "monthly_mae", "quarterly_mae_guessed": "quarterly_mae"}
    )


def backtest_summary(
    errors_df: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Average ``metrics`` over the ``uploads`` of a backtest, weighting each upload equally."""
    means = [avg(name).alias(name) for name in metrics]
    return errors_df.groupBy(*by).agg(count("*").alias("uploads"), *means)


def error_by_horizon(monthly_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each method's monthly MAE by forecast horizon in months."""
    horizon = calendar_months_between("upload_date", "month_start").alias(
        "months_ahead"
    )
    return monthly_df.groupBy(*by, horizon).agg(
        count("*").alias("forecasts"),
        *[
            avg(F.abs(col(name) - col("actual"))).alias(f"mae_{name}")
            for name in METHODS
        ],
        avg("actual").alias("mean_actual"),
    )
