"""Tests that weekly history files, whose rows are highly repetitive, compress well."""

import gzip
from pathlib import Path

from dealcast.plans.histories import build_snapshot_history


def test_both_histories_are_gzipped_csv_with_headers(spark, small_data, folder):
    build_snapshot_history(spark, small_data, folder.root)
    for name in ("complete_history", "history"):
        compressed = [
            file.read_bytes() for file in Path(folder.path(name)).glob("part-*")
        ]
        decompressed = list(map(gzip.decompress, compressed))
        assert all(
            content.lower().startswith(b"upload_date,") for content in decompressed
        )
        assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))
