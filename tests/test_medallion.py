"""Tests for the medallion layers on a small customer dataset with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from tests.made_up import append_raw_file, write_tables
from tests.support import SimulatedCrash, to_multiset, stop_after
from tierhouse.errors import AuditError, SchemaError
from tierhouse.operators.conform import conform
from tierhouse.operators.profile import compute_table_checksum
from tierhouse.plans.medallion import layers, quality, refresh
from tierhouse.sources.raw import create_dataframe, read_raw
from tierhouse.sources.tables import Table

# (id, country, continent)
CUSTOMERS = [
    *[
        (1, "repeats", "X"),
        (1, "repeats", "X"),
        (2, "repeats", "X"),
        (3, "repeats", "X"),
    ],
    (4, "no shops", "X"),
    (5, None, "X"),
    *[
        (6, "two continents", "X"),
        (7, "two continents", "Y"),
        (8, "two continents", "Y"),
    ],
    (9, "no continent", None),
    (None, "no client ids", "X"),
    (20, "no shop ids", "X"),
    *[(100 + number, "tie", "X") for number in range(23)],
]
# (id, country)
FRANCHISES = [
    *[(10, "repeats"), (10, "repeats"), (11, "repeats")],
    (12, "no customers"),
    (13, None),
    (14, "two continents"),
    (15, "no continent"),
    (16, "no client ids"),
    (None, "no shop ids"),
    *[(100 + number, "tie") for number in range(40)],
]
# Client 6 changes country, leaving their previous group empty, and client 30 is new.
UPDATES = [(6, "repeats", "X"), (30, "no customers", "Z")]

EXPECTED_GOLD = [
    ("Y", "two continents", 2, 1, 2.0),
    ("X", "repeats", 3, 2, 1.5),
    (None, "no continent", 1, 1, 1.0),
    ("X", "two continents", 1, 1, 1.0),
    ("X", "tie", 23, 40, 0.58),
    ("X", "no client ids", 0, 1, 0.0),
    ("X", "no shop ids", 1, 0, None),
]
EXPECTED_GOLD_AFTER_UPDATES = [
    *[
        row
        for row in EXPECTED_GOLD
        if row[:2] not in {("X", "repeats"), ("X", "two continents")}
    ],
    ("X", "repeats", 4, 2, 2.0),
    ("Z", "no customers", 1, 1, 1.0),
]


def to_customer_records(rows):
    return [dict(zip(("customerid", "country", "continent"), row)) for row in rows]


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "sales_customers": to_customer_records(CUSTOMERS),
        "customer_updates": to_customer_records(UPDATES),
        "sales_franchises": [
            {"franchiseid": id_, "country": country} for id_, country in FRANCHISES
        ],
    }
    return write_tables(tmp_path / "raw", tables)


def collect_medallion_tables(lake):
    bronze = [lake.bronze(layers.RAW_CUSTOMERS), lake.bronze(layers.RAW_FRANCHISES)]
    silver = [lake.silver(layers.CLIENTS), lake.silver(layers.FRANCHISES)]
    return [
        to_multiset(table.read())
        for table in (*bronze, *silver, lake.gold(layers.KPI_TABLE))
    ]


def test_kpi_ranking_and_chart_series(spark, data_dir):
    ranked = [tuple(row) for row in refresh.gold_kpi_ranking(spark, data_dir).collect()]
    assert ranked == [
        (*row, rank) for row, rank in zip(EXPECTED_GOLD, [1, 2, 3, 3, 5, 6, 7])
    ]
    assert to_multiset(refresh.kpi_chart_series(spark, data_dir)) == to_multiset(
        [
            ("two continents", 1, 1.5, "1.5"),
            ("repeats", 2, 1.5, "1.5"),
            ("no continent", 1, 1.0, "1.0"),
            ("tie", 40, 0.58, "0.6"),
            ("no client ids", 1, 0.0, None),
            ("no shop ids", 0, None, None),
        ]
    )


def test_refresh_recovers_from_crash_between_layers_and_is_idempotent(
    spark, data_dir, open_lake
):
    with stop_after(Table, "replace", calls=3), pytest.raises(SimulatedCrash):
        refresh.medallion_refresh(spark, data_dir, open_lake())
    assert not open_lake().gold(layers.KPI_TABLE).exists()

    assert to_multiset(
        refresh.medallion_refresh(spark, data_dir, open_lake())
    ) == to_multiset(EXPECTED_GOLD)
    before_rerun = collect_medallion_tables(open_lake())
    assert before_rerun[:2] == [
        to_multiset(read_raw(spark, data_dir, name))
        for name in (layers.RAW_CUSTOMERS, layers.RAW_FRANCHISES)
    ]
    refresh.medallion_refresh(spark, data_dir, open_lake())
    assert collect_medallion_tables(open_lake()) == before_rerun


def test_customer_upsert_runs_without_original_sources_and_recovers_from_crash(
    spark, data_dir, open_lake, tmp_path
):
    refresh.medallion_refresh(spark, data_dir, open_lake())
    append_raw_file(
        tmp_path / "extract", "customer_updates", to_customer_records(UPDATES)
    )
    with stop_after(Table, "replace", calls=0), pytest.raises(SimulatedCrash):
        refresh.kpi_after_customer_upsert(spark, str(tmp_path / "extract"), open_lake())
    assert to_multiset(open_lake().gold(layers.KPI_TABLE).read()) == to_multiset(
        EXPECTED_GOLD
    )

    gold_df = refresh.kpi_after_customer_upsert(
        spark, str(tmp_path / "extract"), open_lake()
    )
    assert to_multiset(gold_df) == to_multiset(EXPECTED_GOLD_AFTER_UPDATES)
    assert open_lake().silver(layers.CLIENTS).read().count() == len(CUSTOMERS) + 1
    assert ("repeats", 2, 2.0, "2.0") in to_multiset(
        refresh.kpi_chart_series(spark, data_dir, open_lake())
    )


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (refresh.silver_clients_conform, layers.RAW_CUSTOMERS, layers.CLIENTS),
        (refresh.silver_franchises_conform, layers.RAW_FRANCHISES, layers.FRANCHISES),
    ],
)
def test_missing_column_fails_before_silver_is_modified(
    spark, data_dir, lake, tmp_path, job, source, table
):
    before = to_multiset(job(spark, data_dir, lake))
    read_raw(spark, data_dir, source).drop("country").write.parquet(
        str(tmp_path / "broken" / f"{source}.parquet")
    )
    with pytest.raises(SchemaError, match="country"):
        job(spark, str(tmp_path / "broken"), lake)
    assert to_multiset(lake.silver(table).read()) == before


def test_conform_is_case_insensitive_and_rejects_unknown_rename_column(spark):
    df = spark.sql("SELECT 'x' AS other, 1 AS customerID")
    assert conform(
        df, ["customerid", "other"], {"customerid": "id_client"}
    ).columns == ["id_client", "other"]
    with pytest.raises(SchemaError):
        conform(df, ["customerid"], {"customer_id": "id_client"})


def test_union_of_valid_and_quarantined_clients_equals_input(spark, data_dir, lake):
    for _ in range(2):
        quarantined_df = quality.silver_clients_quarantine(spark, data_dir, lake)
    expected_reasons = [(None, "null_id"), (5, "null_country"), (4, "no_franchise")]
    assert to_multiset(quarantined_df.select("id_client", "reason")) == to_multiset(
        expected_reasons
    )
    combined_df = (
        lake.silver("valid_clients").read().union(quarantined_df.drop("reason"))
    )
    assert to_multiset(
        combined_df.select("id_client", "country", "continent")
    ) == to_multiset(CUSTOMERS)


def test_audit_fails_on_row_count_mismatch(spark, data_dir, lake):
    assert ("silver", "clients", 35, 33, 1) in to_multiset(
        quality.layer_row_audit(spark, data_dir, lake)
    )
    lake.silver(layers.CLIENTS).rewrite(lambda df: df.distinct())
    with pytest.raises(AuditError, match="silver clients has 34 rows"):
        quality.audit_layers(lake, data_dir)


def test_content_audit_detects_changes_when_row_counts_match(spark, data_dir, lake):
    refresh.medallion_refresh(spark, data_dir, lake)
    lake.bronze(layers.RAW_FRANCHISES).rewrite(lambda df: df.repartition(3))
    shifted_columns = {"country": F.lit(None).cast("string"), "size": F.col("country")}
    lake.silver(layers.FRANCHISES).rewrite(lambda df: df.withColumns(shifted_columns))
    lake.silver(layers.CLIENTS).rewrite(lambda df: df.replace(1, 2, "id_client"))

    audit_rows = quality.layer_content_audit(spark, data_dir, lake).collect()
    assert all(row.nb_rows == row.nb_source_rows for row in audit_rows)
    assert {(row.layer, row.is_faithful) for row in audit_rows} == {
        ("bronze", True),
        ("silver", False),
    }


def test_checksum_distinguishes_microseconds_and_duplicate_pairs(spark):
    def compute_checksum(*micros):
        return compute_table_checksum(
            create_dataframe(spark, [(n,) for n in micros], "n bigint").select(
                F.timestamp_micros("n")
            )
        ).first()

    assert compute_checksum(1, 2) == compute_checksum(2, 1) != compute_checksum(1, 3)
    assert compute_checksum(1, 1) != compute_checksum(2, 2)
