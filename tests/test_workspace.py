"""Intermediate results go to the shared folder, and concurrent actions behave as one."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

from dealcast.concurrency import run_concurrently
from dealcast.workspace import materialize, shared_folder, repartition_small_input


class UnconfiguredContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def unconfigured(master):
    return SimpleNamespace(conf={}, sparkContext=UnconfiguredContext(master))


def test_tables_are_kept_under_the_configured_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(unconfigured("yarn"))


def test_a_local_session_gets_one_temporary_folder():
    session = unconfigured("local[2]")
    assert (
        shared_folder(session) == shared_folder(session) == session.sparkContext.folder
    )


def test_the_temporary_folder_goes_when_the_process_ends(pytestconfig):
    program = (
        f"import {__name__} as it; print(it.shared_folder(it.unconfigured('local')))"
    )
    said = subprocess.check_output(
        [sys.executable, "-c", program], cwd=pytestconfig.rootpath
    )
    assert b"dealcast-" in said and not os.path.exists(said.strip())


def test_only_narrow_inputs_are_spread(spark, tmp_path):
    spark.range(100, numPartitions=1).write.parquet(str(tmp_path / "one file"))
    narrow = spark.read.parquet(str(tmp_path / "one file"))
    wide = materialize(spark.range(100, numPartitions=8), "many-files")
    assert (
        repartition_small_input(narrow).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_small_input(wide) is wide


def test_concurrent_actions_inherit_the_job_group_and_pass_on_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "weekly")
    groups = run_concurrently(
        spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
    )
    context.setLocalProperty("spark.jobGroup.id", None)
    assert groups == ["weekly", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
