"""Evaluation metrics for win classification, win ranking and close-time prediction.

Every operator takes grouping columns ``by``, so that one pass evaluates any number of models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from dealcast.functions.scores import baseline_class, predicted_class
from dealcast.operators.ordering import (
    RANGE_ID,
    partition_by_range,
    running_totals,
    sum_preceding_ranges,
)

CLASS_METRICS = ("precision", "recall", "f1")

# Each class is summarized by 500 quantiles, each with a rank error of at most 1/2000. This bounds
# the error of its score distribution at 0.0015, and therefore the AUC error at 0.003.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 2000


def unpivot_by_scorer(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot each row into a model row and a baseline row, each with ``score`` and ``call``."""
    scorer_structs = [
        struct(
            lit(scorer).alias("scorer"),
            col(score_col).alias("score"),
            prediction.alias("call"),
        )
        for scorer, score_col, prediction in (
            ("model", "win_probability", predicted_class()),
            ("guess", "stage_probability", baseline_class()),
        )
    ]
    return scored_df.select(*by, "label", inline(array(*scorer_structs)))


def confusion_matrix(df: DataFrame, by: Sequence[str], prediction: Column) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group, with a win as the positive class."""
    cell_index = col("label") * 2 + prediction
    counts = [
        count_if(cell_index == i).alias(name)
        for i, name in enumerate(("tn", "fp", "fn", "tp"))
    ]
    return df.groupBy(*by).agg(*counts)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def accuracy() -> Column:
    """Return the fraction of correct predictions for a confusion matrix row."""
    return _safe_divide(expr("tn + tp"), expr("tn + fp + fn + tp"))


def class_metrics(label: int) -> dict[str, Column]:
    """Return a class's precision, recall, F1 and support from a confusion matrix; 0 if undefined."""
    tp, fp, fn = map(col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    predicted_count, support = tp + fp, tp + fn
    return {
        "precision": _safe_divide(tp, predicted_count),
        "recall": _safe_divide(tp, support),
        "f1": _safe_divide(2 * tp, predicted_count + support),
        "support": support,
    }


def classification_report(confusion_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand each confusion matrix into per-class metrics and their macro and weighted averages."""
    lost, won = class_metrics(0), class_metrics(1)
    total_support = lost["support"] + won["support"]
    macro = {name: (lost[name] + won[name]) / 2 for name in CLASS_METRICS}
    weighted = {
        name: _safe_divide(
            lost[name] * lost["support"] + won[name] * won["support"], total_support
        )
        for name in CLASS_METRICS
    }
    entries = [
        struct(
            lit(entry).alias("entry"),
            *[metrics[name].alias(f"{name}_score") for name in CLASS_METRICS],
            metrics.get("support", total_support).alias("support"),
        )
        for entry, metrics in {
            "0": lost,
            "1": won,
            "macro": macro,
            "weighted": weighted,
        }.items()
    ]
    return confusion_df.select(
        *by, inline(array(*entries)), accuracy().alias("accuracy")
    )


def _class_sizes() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def _score_counts(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    return df.groupBy(*by, col(score_col).alias("score")).agg(*_class_sizes())


def roc_curve(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Return one ROC point per distinct score, and the origin with a null ``threshold``."""
    counts_df = _score_counts(df, by, score_col)
    cumulative_df = running_totals(
        counts_df, [desc("score")], ["positives", "negatives"], by
    )
    is_max_score = expr(
        "running_positives = positives and running_negatives = negatives"
    )
    is_point = explode(when(is_max_score, lit([False, True])).otherwise(lit([True])))

    def null_if_origin(name: str) -> Column:
        return when(col("is_point"), col(name))

    false_positives = null_if_origin("running_negatives").otherwise(0)
    true_positives = null_if_origin("running_positives").otherwise(0)
    return cumulative_df.withColumn("is_point", is_point).select(
        *by,
        null_if_origin("score").alias("threshold"),
        false_positives.alias("false_positives"),
        true_positives.alias("true_positives"),
        try_divide(false_positives, "total_negatives").alias("fpr"),
        try_divide(true_positives, "total_positives").alias("tpr"),
    )


def _count_concordant_pairs(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the concordant pairs in each group of score counts; a tie counts as half a pair."""
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    negatives_below = F.sum("negatives").over(score_window) - col("negatives") / 2
    pairs_df = counts_df.withColumn("pairs", col("positives") * negatives_below)
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives", "pairs")]
    return pairs_df.groupBy(*group_cols).agg(*sums)


def roc_auc(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Return the class counts and the exact ``auc``, which is null unless both labels occur.

    Concordant pairs are counted within evenly sized range partitions of the scores. A positive
    also outranks every negative in a lower range; adding those pairs takes only one row per range.
    """
    partitioned_df = partition_by_range(
        _score_counts(df, by, score_col), [*by, "score"]
    )
    lower_negatives = sum_preceding_ranges("negatives", by).cast("double")
    pairs_df = _count_concordant_pairs(partitioned_df, [*by, RANGE_ID]).withColumn(
        "pairs", col("pairs") + col("positives") * lower_negatives
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return pairs_df.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(F.sum("pairs"), positives.cast("double") * negatives).alias("auc"),
    )


def auc_vs_baseline(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each model's ``auc`` and the stage baseline's ``guess_auc`` on the same rows."""
    auc_df = roc_auc(unpivot_by_scorer(scored_df, by), [*by, "scorer"], "score")
    return auc_df.groupBy(*by, "positives", "negatives").agg(
        F.max(when(col("scorer") == "model", col("auc"))).alias("auc"),
        F.max(when(col("scorer") == "guess", col("auc"))).alias("guess_auc"),
    )


def approx_auc(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Estimate the AUC to within 0.003 in one pass, shuffling only quantile sketches.

    Quantiles adapt to the score distribution, so the bound also holds for clustered or tied scores.
    """
    percentiles = ", ".join(
        f"{(i + 0.5) / _SKETCH_POINTS}D" for i in range(_SKETCH_POINTS)
    )
    sketches_df = df.groupBy(*by, "label").agg(
        count("*").alias("size"),
        percentile_approx(
            score_col, expr(f"array({percentiles})"), _SKETCH_ACCURACY
        ).alias("points"),
    )
    group_window = Window.partitionBy(*by)
    quantiles_df = sketches_df.select(
        *by,
        "label",
        "points",
        F.sum(expr("size * label")).over(group_window).alias("won"),
        F.sum(expr("size * (1 - label)")).over(group_window).alias("lost"),
    ).withColumn("score", explode("points"))
    group_cols = [*by, "won", "lost"]
    return _count_concordant_pairs(
        _score_counts(quantiles_df, group_cols, "score"), group_cols
    ).select(
        *by,
        col("won").alias("positives"),
        col("lost").alias("negatives"),
        expr("try_divide(pairs, positives * negatives)").alias("auc"),
    )


def calibration(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare predicted and actual win rates and volumes in equal-width probability bins."""
    bin_index = least(floor(col("win_probability") * num_bins), lit(num_bins - 1))
    return scored_df.groupBy(*by, (bin_index / num_bins).alias("band_start")).agg(
        count("*").alias("row_count"),
        avg("win_probability").alias("mean_probability"),
        avg("label").alias("win_rate"),
        F.sum(expr("volume * win_probability")).alias("weighted_volume"),
        F.sum(expr("volume * label")).alias("won_volume"),
    )


def days_mae(prediction_col: str, target_col: str = "time_diff_to_close") -> Column:
    """Return the mean absolute error of a days-to-close prediction."""
    return avg(F.abs(col(target_col).cast("long") - col(prediction_col)))


def close_time_mae(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the model's days-to-close MAE with that of the sales team's estimates."""
    return scored_df.groupBy(*by).agg(
        count("*").alias("row_count"),
        days_mae("expected_closing").alias("guessed_days_mae"),
        days_mae("predicted_days").alias("predicted_days_mae"),
    )


def baseline_report(df: DataFrame) -> DataFrame:
    """Return a one-row evaluation of the training set's stage probabilities and close estimates."""
    class_scores = {
        f"{name}_{outcome}": metrics[name]
        for outcome, metrics in (("won", class_metrics(1)), ("lost", class_metrics(0)))
        for name in CLASS_METRICS
    }
    return confusion_matrix(df, [], baseline_class()).withColumns(
        {
            "accuracy": accuracy(),
            **class_scores,
            "auc": roc_auc(df, [], "stage_probability").select("auc").scalar(),
            "guessed_days_mae": df.agg(days_mae("expected_closing")).scalar(),
        }
    )
