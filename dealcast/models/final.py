"""Fit, save and load the final models, trained on all resolved deals to score open deals."""

from pyspark.sql import DataFrame

from dealcast.concurrency import run_concurrently
from dealcast.models.encoding import Encoding
from dealcast.models.forest import Forest, ForestModel
from dealcast.models.logistic import Logistic, LogisticModels
from dealcast.sources.outputs import OutputFolder
from dealcast.workspace import materialize


def save_models(
    train_df: DataFrame, folder: OutputFolder, forest: Forest | None = None
) -> LogisticModels:
    """Fit and save the encoding, the win model and, if given, the close-time ``forest``."""
    spark = folder.spark
    encoding = Encoding.fit(train_df, folder.path("encoding"))

    def fit_win_model(features_df: DataFrame) -> LogisticModels:
        return Logistic().fit(features_df, encoding, folder.path("win_model"))

    if forest is None:
        features_df = encoding.features(train_df, ["snapshot_id", "label"]).drop(
            "codes"
        )
        return fit_win_model(materialize(features_df, "features"))
    keep_cols = ["snapshot_id", "stage", "label", forest.target]
    features_df = materialize(encoding.features(train_df, keep_cols), "features")
    _, win_model = run_concurrently(
        spark,
        lambda: forest.fit(features_df).save(
            spark, folder.path("close_time_model.json")
        ),
        lambda: fit_win_model(features_df),
    )
    return win_model


def load_win_model(folder: OutputFolder) -> LogisticModels:
    """Load the saved win model together with its ``encoding``."""
    encoding = Encoding.load(folder.spark, folder.path("encoding"))
    return LogisticModels.load(folder.spark, folder.path("win_model"), encoding)


def load_close_time_model(folder: OutputFolder) -> ForestModel:
    """Load the saved close-time model."""
    return ForestModel.load(folder.spark, folder.path("close_time_model.json"))
