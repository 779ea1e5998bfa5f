"""Layered Parquet tables on vanilla Spark: bronze-to-gold refreshes, lookups, merges and streaming."""

from tierhouse.operators.merge import MergeStats, insert_missing, upsert
from tierhouse.session import build_session
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.scratch import release_scratch
from tierhouse.sources.tables import Table

__all__ = [
    "Lakehouse",
    "MergeStats",
    "Table",
    "build_session",
    "insert_missing",
    "release_scratch",
    "upsert",
]
