from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_final_plan, settings
from tierhouse import Lakehouse
from tierhouse.errors import TierhouseError
from tierhouse.sources.batches import list_batch_folders, create_batch_writer
from tierhouse.sources.folders import Folder
from tierhouse.sources.parallel import run_concurrently
from tierhouse.sources.raw import create_dataframe
from tierhouse.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    StagingArea,
    checkpoint_dataframe,
    materialize,
    ensure_size_stats,
    release_scratch,
    get_checkpoint_dir,
    staged,
)


class UnconfiguredSession:
    """SparkSession stub with no checkpoint directory configured."""

    def __init__(self, master: str):
        self.conf = {}
        self.checkpoint_dir = None
        self.sparkContext = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: self.checkpoint_dir,
            setCheckpointDir=lambda path: setattr(self, "checkpoint_dir", path),
        )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert get_checkpoint_dir(spark) == checkpoint_dir
    assert urlparse(Lakehouse.scratch(spark).root.path).path.startswith(checkpoint_dir)
    with staged(spark.range(3)) as staged_df:
        assert all(
            urlparse(path).path.startswith(checkpoint_dir)
            for path in staged_df.inputFiles()
        )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(TierhouseError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(UnconfiguredSession("yarn"))


def test_local_mode_creates_and_reuses_temp_checkpoint_dir():
    session = UnconfiguredSession("local[2]")
    assert Path(get_checkpoint_dir(session)).is_dir()
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


def test_batches_are_sorted_numerically_and_keep_all_columns(spark, tmp_path):
    values = [(10, "a"), (2, "b"), (-1, None), (10, "c")]

    def write_batches(rows, name):
        create_batch_writer(
            create_dataframe(spark, rows, "batch int, name string"), "batch"
        ).parquet(str(tmp_path / name))
        return list_batch_folders(Folder(spark, str(tmp_path / name)))

    assert [
        (batch, to_multiset(spark.read.parquet(folder.path)))
        for batch, folder in write_batches(values, "numbered")
    ] == [
        (batch, to_multiset(row for row in values if row[0] == batch))
        for batch in (-1, 2, 10)
    ]
    with pytest.raises(ValueError, match="batch number"):
        write_batches([*values, (None, "d")], "unnumbered")


def test_release_scratch_removes_temp_files_and_schemas(spark, lake):
    persistent_table = lake.silver("t").replace(spark.range(2))
    scratch_table = (
        Lakehouse.scratch(spark)
        .silver("t")
        .replace(checkpoint_dataframe(materialize(spark.range(3))))
    )
    release_scratch(spark)
    assert not [
        path for path in Path(get_checkpoint_dir(spark)).rglob("*") if path.is_file()
    ]
    assert not spark.catalog.databaseExists(scratch_table.name.partition(".")[0])
    assert persistent_table.read().count() == 2


def test_staging_preserves_schema_and_rows_and_cleans_up_on_exit(spark):
    df = create_dataframe(spark, [(2, "a"), (-1, None)], "batch bigint, name string")
    with staged(df) as staged_df:
        assert (staged_df.dtypes, to_multiset(staged_df)) == (
            df.dtypes,
            to_multiset(df),
        )
        files = [Path(urlparse(path).path) for path in staged_df.inputFiles()]
    assert files and not any(path.exists() for path in files)


def test_size_stats_enable_broadcast_join_without_shuffle(spark):
    distinct_keys_df = (
        spark.range(200_000).select((F.col("id") % 3).alias("id")).distinct()
    )
    assert ensure_size_stats(distinct_keys_df) is distinct_keys_df

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        large_df = spark.range(500_000)
        assert "ShuffleQueryStage" in get_final_plan(
            large_df.join(distinct_keys_df, "id", "left_semi")
        )
        assert "ShuffleQueryStage" not in get_final_plan(
            large_df.join(ensure_size_stats(distinct_keys_df), "id", "left_semi")
        )


def test_concurrent_steps_complete_even_if_one_fails(spark):
    assert run_concurrently(spark, lambda: spark.range(2).count(), lambda: "done") == [
        2,
        "done",
    ]

    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_create_dataframe_enforces_declared_schema(spark):
    df = create_dataframe(
        spark, [(1, None, "Orléa")], "id bigint, amount bigint, city string"
    )
    assert df.dtypes == [("id", "bigint"), ("amount", "bigint"), ("city", "string")]
    assert to_multiset(df) == to_multiset([(1, None, "Orléa")])
    with pytest.raises(ValueError):
        create_dataframe(spark, [(1,)], "id bigint, city string")
