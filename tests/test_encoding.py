"""Tests for feature encoding with unseen values and vocabularies too large to inline."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dealcast.models import encoding
from dealcast.models.encoding import Encoding
from dealcast.operators.training import materialize_snapshots, build_training_rows
from tests.building import table, collect_tuples, week

SNAPSHOT_SCHEMA = "snapshot_id int, owner string, region string, volume double, product_counts map<string, long>"


def make_snapshots(spark, *rows):
    key_columns = {
        "opportunity_name": col("snapshot_id").cast("string"),
        "upload_date": lit(week(0)),
    }
    return table(spark, SNAPSHOT_SCHEMA, rows).withColumns(
        {**key_columns, "age_days": lit(5), "label": lit(1)}
    )


@pytest.mark.parametrize("inline_levels", [0, 64])
def test_encodes_new_rows_with_fitted_vocabulary_and_scaling(
    spark, monkeypatch, inline_levels
):
    monkeypatch.setattr(encoding, "INLINE_LEVELS", inline_levels)
    train_rows = [
        (1, "Owner_2", "R", 10.0, {"z": 1}),
        (2, "Owner_10", "R", 30.0, {"z": 3, "b": 2}),
    ]
    encoder = Encoding.fit(make_snapshots(spark, *train_rows))
    test_df = make_snapshots(
        spark, train_rows[0], (3, "Owner_7", "S", 50.0, {"b": 1, "new": 1})
    )
    entries_df = encoder.classifier_entries(
        test_df.withColumn("age_days", lit(99)), ["snapshot_id"]
    )
    assert collect_tuples(entries_df) == [
        (1, "owner=Owner_2", 1.0),
        (3, "product=b", 0.5),
        (3, "product=z", -0.5),
        (3, "volume", 2.0),
    ]
