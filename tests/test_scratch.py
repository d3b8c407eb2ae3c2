"""Test storage and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pagetrail.plans.concurrency import run_concurrently
from pagetrail.session import temporary_settings
from pagetrail.sources.scratch import (
    ScratchTable,
    materialise,
    scratch_scope,
    get_checkpoint_dir,
)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialise(spark.range(0, 3, 1, 1)).inputFiles()
    assert (
        Path(get_checkpoint_dir(spark).removeprefix("file:"))
        in Path(file.removeprefix("file://")).parents
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_replacing_table_deletes_old_files_and_recomputes_metrics(spark):
    first = ScratchTable(spark.range(0, 4, 1, 1), total=F.sum("id"))
    (first_file,) = first.rows.inputFiles()
    second = first.replaced_by(first.rows.filter("id > 1"))
    assert (
        first.count,
        first.metrics["total"],
        second.count,
        second.metrics["total"],
    ) == (4, 6, 2, 5)
    assert not Path(first_file.removeprefix("file://")).exists()


def test_scratch_scope_deletes_only_tables_written_inside_it(spark):
    def write_scratch_table() -> Path:
        return Path(
            materialise(spark.range(0, 3, 1, 1)).inputFiles()[0].removeprefix("file://")
        )

    existing_file = write_scratch_table()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
    assert [
        file.exists() for file in (existing_file, *scoped_files, write_scratch_table())
    ] == [True, False, False, True]


def test_temporary_settings_are_reverted_after_failure(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "my.setting": "x"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("my.setting", None),
    ) == ("8", None)
