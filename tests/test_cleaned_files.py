"""Tests that intermediate cleaned lines are compressed when building the training set."""

from pathlib import Path

from dealcast.plans import training_sets


def test_cleaned_lines_are_staged_as_gzip_files(spark, small_data, folder):
    assert not training_sets.export_to_training_set(
        spark, small_data, folder.root
    ).isEmpty()
    assert {
        file.suffix for file in Path(folder.path("cleaned_lines")).glob("part-*")
    } == {".gz"}
