"""Read-only reports on the client table and on how a batch would change it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.text import normalize_email
from tierhouse.operators.changes import get_changed_fields, diff_by_key
from tierhouse.operators.components import find_linked_groups
from tierhouse.operators.merge import compute_upsert
from tierhouse.operators.ordering import with_row_numbers
from tierhouse.plans.clients.terms import (
    CLIENTS,
    DETAIL_COLUMNS,
    FEED,
    CLIENT_KEY,
    UPDATES,
)
from tierhouse.sources.raw import read_raw


def clients_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each client as added, removed, changed or unchanged, treating the batch as the new version."""
    return diff_by_key(
        read_raw(spark, data_dir, CLIENTS),
        read_raw(spark, data_dir, UPDATES),
        CLIENT_KEY,
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field that an upsert would change but an insert-only merge would not."""
    return get_changed_fields(
        read_raw(spark, data_dir, CLIENTS),
        read_raw(spark, data_dir, UPDATES),
        CLIENT_KEY,
    )


def merged_clients_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full client table as it would be after an upsert, sorted by key and with row numbers."""
    merged_df = compute_upsert(
        read_raw(spark, data_dir, CLIENTS),
        read_raw(spark, data_dir, UPDATES),
        CLIENT_KEY,
    )
    return with_row_numbers(
        merged_df,
        [F.asc_nulls_first(name) for name in (*CLIENT_KEY, *DETAIL_COLUMNS)],
        "row_no",
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the client ids that ever shared an email address, directly or transitively.

    A merge on the id cannot detect these duplicates. Matching ignores case and leading or trailing
    spaces, and null or blank addresses never match.
    """
    clients_df, feed_df = (
        read_raw(spark, data_dir, name).select("client_id", "email")
        for name in (CLIENTS, FEED)
    )
    return find_linked_groups(
        clients_df.union(feed_df).withColumn("email", normalize_email(F.col("email"))),
        "client_id",
        "email",
    )
