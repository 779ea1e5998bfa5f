from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, to_multiset, inject_task_failure, stop_after
from tierhouse import Lakehouse, Table
from tierhouse.errors import SchemaError, TableError
from tierhouse.sources.folders import Folder
from tierhouse.sources.raw import create_dataframe


def ids(spark, *values):
    return create_dataframe(spark, [(value,) for value in values], "id bigint")


def get_local_path(table) -> Path:
    return Path(urlparse(table.folder.path).path)


def get_data_file_mtimes(table) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in get_local_path(table).rglob("*.parquet")
    }


def test_tables_are_registered_under_layer_schemas(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "it's a lake"))
    for i, table in enumerate([lake.bronze("t"), lake.silver("t"), lake.gold("t")]):
        table.replace(ids(spark, 7)).replace(ids(spark, i))

    assert {"bronze", "silver", "gold"} <= {
        schema.name for schema in spark.catalog.listDatabases()
    }
    assert to_multiset(
        spark.sql("FROM bronze.t UNION ALL FROM silver.t UNION ALL FROM gold.t")
    ) == to_multiset([(0,), (1,), (2,)])


@pytest.mark.parametrize("name", ["", "1st", "a b", "../up", "t; DROP TABLE t"])
def test_rejects_invalid_table_names(lake, name):
    with pytest.raises(ValueError):
        lake.silver(name)


def test_read_raises_for_missing_table(lake):
    assert not lake.gold("t").exists()
    with pytest.raises(TableError):
        lake.gold("t").read()


def test_round_trip_preserves_data_types(spark, lake):
    schema = "`a.b c` decimal(8,2), at timestamp, s struct<x:double,`y z`:array<string>>, m map<string,int>, b binary"
    timestamp = datetime(1899, 1, 2, 3, 4, 5, 678901, UTC)
    df = spark.createDataFrame(
        [
            (Decimal("1.50"), timestamp, (None, []), {"k": None}, b"\x00"),
            (None, None, None, None, None),
        ],
        schema,
    )
    stored_df = lake.bronze("t").replace(df).read()
    assert stored_df.schema == df.schema
    assert to_multiset(stored_df) == to_multiset(df)


def test_replace_overwrites_data_and_schema(spark, lake):
    table = lake.bronze("t").replace(ids(spark, 1, 2))
    table.replace(create_dataframe(spark, [("x",)], "name string"))
    assert table.read().dtypes == [("name", "string")]
    assert to_multiset(spark.table(table.name)) == to_multiset([("x",)])


def test_empty_table_preserves_schema_across_sessions(spark, open_lake):
    open_lake().silver("t").replace(ids(spark))
    assert open_lake().silver("t").read().dtypes == [("id", "bigint")]


def test_table_can_be_replaced_from_itself(spark, lake):
    table = lake.silver("t").replace(ids(spark, 1, 2, 3))
    table.replace(table.read().filter("id > 1"))
    table.rewrite(lambda df: df.select((F.col("id") * 10).alias("id")))
    assert to_multiset(table.read()) == to_multiset([(20,), (30,)])


def test_rewrite_and_append_reject_schema_changes(spark, lake):
    table = lake.silver("t").replace(ids(spark, 1))
    with pytest.raises(SchemaError):
        table.rewrite(lambda df: df.withColumn("more", F.lit(1)))
    with pytest.raises(SchemaError):
        table.append(create_dataframe(spark, [("2",)], "id string"))
    assert to_multiset(table.read()) == to_multiset([(1,)])


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, open_lake, write):
    table = open_lake().silver("t").replace(ids(spark, 1), {1: 1})
    mtimes_before = get_data_file_mtimes(table)
    with pytest.raises(Exception, match="made to fail"):
        getattr(table, write)(
            inject_task_failure(spark.range(0, 100, 1, 4), F.col("id") == 99),
            {1: 1, 2: 100},
        )

    assert get_data_file_mtimes(table) == mtimes_before
    for reader in (table, open_lake().silver("t")):
        assert to_multiset(reader.read()) == to_multiset([(1,)])
        assert reader.progress() == {1: 1}


def test_ignores_uncommitted_files_from_crashed_writer(spark, open_lake):
    table = open_lake().silver("t").replace(ids(spark, 1))
    ids(spark, 2).write.parquet(f"{table.folder.path}/00000002_abcdef")
    ids(spark, 3).write.parquet(
        f"{next(get_local_path(table).glob('00000001_*'))}/_added/abcdef/rows"
    )

    reopened = open_lake().silver("t")
    assert (to_multiset(reopened.read()), reopened.last_batch()) == (
        to_multiset([(1,)]),
        None,
    )
    reopened.append(ids(spark, 5))
    assert to_multiset(spark.table(reopened.name)) == to_multiset([(1,), (5,)])
    assert to_multiset(reopened.replace(ids(spark, 4)).read()) == to_multiset([(4,)])


def test_append_does_not_modify_existing_files(spark, open_lake):
    table = open_lake().silver("t").replace(ids(spark, 1))
    mtimes_before = get_data_file_mtimes(table)
    table.append(ids(spark, 1, 2)).append(ids(spark))

    assert mtimes_before.items() <= get_data_file_mtimes(table).items()
    assert (
        to_multiset(spark.table(table.name))
        == to_multiset(open_lake().silver("t").read())
        == to_multiset([(1,), (1,), (2,)])
    )


def test_batch_progress_persists_until_table_is_replaced(spark, lake):
    table = lake.silver("t").replace(ids(spark, 1), {-2: 1})
    assert table.append(ids(spark, 2)).progress() == {-2: 1}
    assert table.append(ids(spark, 3), {-2: 1, 0: 4}).last_batch() == 0
    assert table.rewrite(lambda df: df).progress() == {-2: 1, 0: 4}
    assert table.rewrite(lambda df: df, {5: 3}).last_batch() == 5
    assert table.replace(ids(spark, 1)).last_batch() is None


def test_append_batches_commits_in_order_including_empty_batches(spark, open_lake):
    table = open_lake().silver("t").replace(ids(spark))
    table.append_batches(
        spark.range(-3, 40, 1, 1), "id", {batch: {batch: 1} for batch in range(-3, 41)}
    )
    reopened = open_lake().silver("t")
    assert (reopened.last_batch(), to_multiset(reopened.read())) == (
        40,
        to_multiset(spark.range(-3, 40)),
    )
    assert to_multiset(spark.table(table.name)) == to_multiset(spark.range(-3, 40))


def test_append_commits_via_marker_without_moving_files(spark, open_lake):
    table = open_lake().silver("t").replace(ids(spark, 1))
    mtimes_before = get_data_file_mtimes(table)
    with stop_after(Folder, "create_file", calls=3), pytest.raises(SimulatedCrash):
        table.append_batches(ids(spark, 3, 2), "id", {2: {2: 1}, 3: {2: 1, 3: 1}})
    mtimes_after_crash = get_data_file_mtimes(table)
    assert (to_multiset(spark.table(table.name)), table.progress()) == (
        to_multiset([(1,), (2,)]),
        {2: 1},
    )

    table.append(ids(spark, 3))
    assert to_multiset(open_lake().silver("t").read()) == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert (
        mtimes_before.items()
        < mtimes_after_crash.items()
        < get_data_file_mtimes(table).items()
    )


def test_reader_sees_writes_from_another_session(spark, open_lake):
    reader = open_lake().silver("t").replace(ids(spark, 1))
    writer = open_lake().silver("t")
    writer.append(ids(spark, 2))
    assert to_multiset(reader.read()) == to_multiset([(1,), (2,)])
    writer.replace(ids(spark, 3))
    assert to_multiset(reader.read()) == to_multiset([(3,)])


def test_rewrite_fails_on_concurrent_modification(spark, open_lake):
    table = open_lake().silver("t").replace(ids(spark, 1))

    def simulate_concurrent_write(df):
        open_lake().silver("t").replace(ids(spark, 2))
        return df

    with pytest.raises(TableError, match="another writer"):
        table.rewrite(simulate_concurrent_write)
    assert to_multiset(table.read()) == to_multiset([(2,)])


def test_old_snapshots_remain_readable_after_later_writes(spark, lake):
    table = lake.silver("t")
    snapshots = [table.replace(ids(spark, i)).read() for i in range(5)]
    assert [to_multiset(df) for df in snapshots] == [
        to_multiset([(i,)]) for i in range(5)
    ]


def test_superseded_folders_are_listed_but_not_deleted(spark, open_lake):
    for i in range(4):
        table = open_lake().silver("t").replace(ids(spark, i))
    for uncommitted_folder in ("00000003_abcdef", "00000005_abcdef"):
        (get_local_path(table) / uncommitted_folder).mkdir()

    assert open_lake().superseded_folders() == []
    superseded = [
        Path(urlparse(path).path)
        for path in open_lake().superseded_folders(timedelta(0))
    ]
    assert [int(path.name.partition("_")[0]) for path in superseded] == [1, 2, 3, 3]
    assert all(path.exists() for path in superseded)


def test_replace_does_not_overwrite_unrelated_table_with_same_name(
    spark, lake, tmp_path
):
    managed = lake.silver("managed")
    external = lake.silver("external")
    view = lake.silver("a_view")
    ids(spark, 1).write.saveAsTable(managed.name)
    ids(spark, 1).write.option("path", str(tmp_path / "elsewhere")).saveAsTable(
        external.name
    )
    spark.sql(f"CREATE VIEW {view.name} AS SELECT 1 AS id")

    for table in (managed, external, view):
        with pytest.raises(TableError, match="already names"):
            table.replace(create_dataframe(spark, [("x",)], "name string"))
        assert to_multiset(spark.table(table.name)) == to_multiset([(1,)])


def test_lakehouse_can_be_reopened_with_persistent_catalog(spark, tmp_path):
    def open_table():
        return Lakehouse(spark, str(tmp_path / "lake"), namespace="lasting").silver("t")

    open_table().replace(ids(spark, 1))
    open_table().append(ids(spark, 2))
    assert to_multiset(open_table().read()) == to_multiset([(1,), (2,)])
    assert to_multiset(open_table().replace(ids(spark, 3)).read()) == to_multiset(
        [(3,)]
    )

    # Reads skip registration if the catalog entry is current, but repair a stale entry left by a crashed writer.
    with stop_after(Table, "_register", calls=0):
        assert to_multiset(open_table().read()) == to_multiset([(3,)])
        with pytest.raises(SimulatedCrash):
            open_table().replace(ids(spark, 4))
    assert (
        to_multiset(open_table().read())
        == to_multiset(spark.table("lasting_silver.t"))
        == to_multiset([(4,)])
    )
