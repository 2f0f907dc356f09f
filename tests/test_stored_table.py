"""Test that stored tables handle out-of-order batches, replays and interrupted writes."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from dealcast.operators.lines import deduplicate_lines
from dealcast.schema import DEAL_KEY, SNAPSHOT_LINES
from dealcast.sources import files, logs
from dealcast.sources.logs import KeyedLog
from dealcast.sources.outputs import write_report
from dealcast.sources.stored_table import StoredTable, UnfinishedWriteError
from tests.building import make_line, lines, table, collect_tuples, week

FIRST_BATCH = [
    make_line("A", 0, row_no=0),
    make_line("A", 1, row_no=1),
    make_line("B", 1, row_no=2, product=None),
]
SECOND_BATCH = [
    make_line("B", 1, row_no=3, product=None, volume=None),
    make_line("A", 2, row_no=4),
]
MERGED_ROWS = [FIRST_BATCH[0], FIRST_BATCH[1], *SECOND_BATCH]


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SNAPSHOT_LINES)


def get_partition_file_mtimes(stored_table, week_number):
    partition_path = Path(stored_table.data_path, f"upload_date={week(week_number)}")
    return {file.name: file.stat().st_mtime_ns for file in partition_path.iterdir()}


def test_merge_is_idempotent_and_order_independent(spark, stored):
    for batch in (SECOND_BATCH, FIRST_BATCH, [], FIRST_BATCH):
        stored.merge(lines(spark, batch), deduplicate_lines)
    assert collect_tuples(stored.read()) == collect_tuples(lines(spark, MERGED_ROWS))


def test_merge_rewrites_only_affected_partitions(spark, stored):
    stored.merge(lines(spark, FIRST_BATCH), deduplicate_lines)
    unaffected_mtimes = get_partition_file_mtimes(stored, 0)
    affected_mtimes = get_partition_file_mtimes(stored, 1)
    stored.merge(lines(spark, SECOND_BATCH), deduplicate_lines)
    assert get_partition_file_mtimes(stored, 0) == unaffected_mtimes
    assert get_partition_file_mtimes(stored, 1) != affected_mtimes


def test_merge_recovers_partition_lost_in_interrupted_write(spark, stored):
    stored.merge(lines(spark, FIRST_BATCH), deduplicate_lines)

    def truncate_partition_and_fail(df):
        partition_path = f"{stored.data_path}/upload_date={week(1)}"
        df.limit(0).drop("upload_date").write.parquet(partition_path, mode="overwrite")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        stored.merge(lines(spark, SECOND_BATCH), truncate_partition_and_fail)
    with pytest.raises(UnfinishedWriteError):
        stored.read()
    stored.merge(lines(spark, SECOND_BATCH), deduplicate_lines)
    assert collect_tuples(stored.read()) == collect_tuples(lines(spark, MERGED_ROWS))


def test_keyed_log_reads_latest_batch_per_key(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path / "log"), SNAPSHOT_LINES, [DEAL_KEY])
    assert log.read().isEmpty()
    log.reset(lines(spark, FIRST_BATCH))
    updates_df = lines(spark, [make_line("A", 5, row_no=9)])
    log.replace(1, updates_df, updates_df)
    log.compact()
    log.replace(
        2, table(spark, f"{DEAL_KEY} string", ["B", "C"]), updates_df.filter(lit(False))
    )
    assert log.bases.batches() == [0, 1]
    assert collect_tuples(log.read(before=1, keys=updates_df), "row_no") == [(0,), (1,)]
    assert collect_tuples(log.read(before=2), "row_no") == [(2,), (9,)]
    assert collect_tuples(log.read()) == collect_tuples(updates_df)


def test_key_lookup_prefilters_rows_before_join(spark, tmp_path, monkeypatch):
    join_spy = Mock(wraps=logs.attach)
    monkeypatch.setattr(logs, "attach", join_spy)
    monkeypatch.setattr(logs, "CLUSTERS", 1)
    log = logs.BatchLog(
        spark, str(tmp_path / "log"), SNAPSHOT_LINES, [DEAL_KEY, "product"]
    )
    log.append(
        0, lines(spark, [make_line(str(n), 0, product=None) for n in range(100)])
    )
    keys_df = lines(spark, [make_line("7", 0, product=None)])
    assert collect_tuples(log.read(keys=keys_df), "row_no") == [(7,)]
    assert join_spy.call_args.args[0].count() == 1


def test_read_skips_uncommitted_batch(spark, tmp_path):
    log = KeyedLog(spark, str(tmp_path / "log"), SNAPSHOT_LINES, [DEAL_KEY])
    log.replace(0, lines(spark, SECOND_BATCH), lines(spark, SECOND_BATCH))
    log.replace(1, lines(spark, FIRST_BATCH), lines(spark, FIRST_BATCH))
    changes_dir = tmp_path / "log" / "changes"
    ignore_success_markers = shutil.ignore_patterns("*_SUCCESS*")
    shutil.copytree(
        changes_dir / "batch=0", changes_dir / "batch=2", ignore=ignore_success_markers
    )
    assert collect_tuples(log.read()) == collect_tuples(lines(spark, FIRST_BATCH))


def test_text_file_is_replaced_atomically(spark, tmp_path):
    path = str(tmp_path / "note")
    files.write_text_atomic(spark, path, "first")
    with pytest.raises(UnicodeEncodeError):
        files.write_text_atomic(spark, path, "\ud800")
    assert files.read_text(spark, path) == "first"
    files.write_text_atomic(spark, path, "second")
    assert files.read_text(spark, path) == "second"


def test_write_report_overwrites_only_incoming_keys(spark, tmp_path):
    def write_metrics(*metrics):
        metrics_df = table(spark, "model_name string, metric_value double", metrics)
        return collect_tuples(
            write_report(metrics_df, str(tmp_path / "report"), "model_name")
        )

    write_metrics(("a", 1.0), ("a", 2.0), ("", 3.0), ("A/é", None))
    assert write_metrics(("a", 5.0)) == [("", 3.0), ("A/é", None), ("a", 5.0)]
