"""The versioned lookup table used to validate sales, combining source entries with entries added later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.arrivals import compute_rows_checksum
from tierhouse.operators.joins import filter_unmatched
from tierhouse.plans.sales.terms import ENTRY, ENTRY_KEY, LOCATION_KEY
from tierhouse.sources.scratch import staged
from tierhouse.sources.tables import Table

IS_ADDED_COL = "is_added"

_EDITION = "edition"
_SOURCE = "source"
_LAST_LOSS = "last_loss"


class VersionedLocationLookup:
    """A lookup whose version (`edition`) increments on each write, so validation results can reference it."""

    def __init__(self, table: Table):
        self._table = table

    def edition(self) -> int:
        return self._table.progress().get(_EDITION, 0)

    def has_only_grown_since(self, version: int) -> bool:
        """Return whether locations have only been added since `version`, so earlier matches remain valid."""
        return self._table.progress().get(_LAST_LOSS, 0) <= version

    def places(self) -> DataFrame:
        """Return one row per city and continent, with `is_added` set if the location is not in the source."""
        return _deduplicate_locations(self._table.snapshot())

    def follow(self, source: DataFrame) -> None:
        """Sync with the source if it has changed. Added entries are kept until their key appears in the source."""
        source_rows = source.select(*ENTRY, F.lit(False).alias(IS_ADDED_COL))
        checkpoint = self._table.progress()
        new_checkpoint = {
            **checkpoint,
            _SOURCE: compute_rows_checksum(source_rows),
            _EDITION: self.edition() + 1,
        }
        if not checkpoint:
            self._table.replace(source_rows, new_checkpoint)
        elif checkpoint[_SOURCE] != new_checkpoint[_SOURCE]:
            entries = source_rows.union(
                filter_unmatched(
                    self._table.snapshot().filter(IS_ADDED_COL), source_rows, ENTRY_KEY
                )
            )
            if not self.places().subtract(_deduplicate_locations(entries)).isEmpty():
                new_checkpoint[_LAST_LOSS] = new_checkpoint[_EDITION]
            self._table.replace(entries, new_checkpoint)

    def extend(self, entries: DataFrame) -> None:
        """Run an insert-only merge on city and country. The version increments only if rows are inserted."""
        with staged(
            filter_unmatched(entries, self._table.snapshot(), ENTRY_KEY)
        ) as new_entries:
            if not new_entries.isEmpty():
                new_checkpoint = {
                    **self._table.progress(),
                    _EDITION: self.edition() + 1,
                }
                self._table.append(
                    new_entries.select(*ENTRY, F.lit(True).alias(IS_ADDED_COL)),
                    new_checkpoint,
                )


def _deduplicate_locations(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*LOCATION_KEY).agg(
        F.bool_and(IS_ADDED_COL).alias(IS_ADDED_COL)
    )
