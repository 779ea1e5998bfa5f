"""Medallion layers: bronze for raw data, silver for conformed data and gold for business-level results."""

from __future__ import annotations

import re
import threading
from datetime import timedelta

from pyspark.sql import SparkSession

from tierhouse.sources.folders import Folder
from tierhouse.sources.scratch import (
    generate_unique_suffix,
    register_scratch,
    get_checkpoint_dir,
)
from tierhouse.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def normalize_identifier(name: str) -> str:
    """Validate that `name` is safe as both a SQL identifier and a folder name, and return it in lowercase."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name.lower()


class Lakehouse:
    """Bronze, silver and gold schemas under one root folder.

    Schemas are created on first use. A `namespace` such as `staging` prefixes their names
    (e.g. `staging_bronze`), which lets several lakehouses share one catalog.

    Writes never delete earlier table versions, because a query or view may still be reading them.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self._prefix = f"{normalize_identifier(namespace)}_" if namespace else ""
        self._schemas: set[str] = set()
        self._tables: dict[tuple[str, str], Table] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, temporary lakehouse in the checkpoint directory, for runs with no prior state."""
        name = f"scratch_{generate_unique_suffix()}"
        lake = cls(spark, f"{get_checkpoint_dir(spark)}/{name}", namespace=name)

        def drop_lakehouse() -> None:
            for schema in lake._schemas:
                spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
            lake.root.remove()

        register_scratch(spark, lake.root, drop_lakehouse)
        return lake

    def bronze(self, name: str) -> Table:
        return self._table("bronze", name)

    def silver(self, name: str) -> Table:
        return self._table("silver", name)

    def gold(self, name: str) -> Table:
        return self._table("gold", name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream `name`, under the same root as its target tables."""
        return (self.root / "checkpoints" / normalize_identifier(name)).path

    def superseded_folders(self, min_age: timedelta = timedelta(days=7)) -> list[str]:
        """List the paths of table versions superseded at least `min_age` ago, for storage cleanup.

        They are safe to delete as long as no running query or session view is that old.
        """
        entries = [
            (layer, name)
            for layer in LAYERS
            for name in (self.root / layer).matches("*")
        ]
        tables = [
            self._table(layer, name)
            for layer, name in entries
            if _IDENTIFIER_PATTERN.fullmatch(name)
        ]
        return sorted(
            path for table in tables for path in table.superseded_folders(min_age)
        )

    def _table(self, layer: str, name: str) -> Table:
        name = normalize_identifier(name)
        schema = self._prefix + layer
        with self._lock:
            if schema not in self._schemas:
                location = (self.root / layer).path
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :location",
                    {"location": location},
                )
                self._schemas.add(schema)
            if (layer, name) not in self._tables:
                folder = self.root / layer / name
                self._tables[layer, name] = Table(
                    self.spark, f"{schema}.{name}", folder
                )
            return self._tables[layer, name]
