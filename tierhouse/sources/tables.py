"""Versioned Parquet tables with atomic writes on any storage.

Spark deletes a table before overwriting it, and refuses to overwrite a table that the query reads.
Each write here therefore goes to a new folder and is committed by creating a marker file in it:

    <table folder>/00000002_<token>/_PUBLISHED_0               a table version
        _added/<token>/batch_folder=8/_PUBLISHED_1             the first append to that version
        _merged/00000001_<token>/_PUBLISHED_0                  its appends, compacted into a nested version

Nothing is renamed, and committed data is deleted only at the request of its writer. A write may store
progress metadata next to its data, committed by the same marker. The folders are the source of truth, so
a new session can recover a table without a persistent metastore. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tierhouse.errors import SchemaError, TableError
from tierhouse.functions.names import quoted
from tierhouse.sources.batches import list_batch_folders, create_batch_writer
from tierhouse.sources.folders import Folder
from tierhouse.sources.scratch import generate_unique_suffix

# Maps each ingested batch ID to the checksum of its rows. String keys hold named metrics recorded by a job.
Progress = Mapping[int | str, int]

_PUBLISHED = "_PUBLISHED_"
_PROGRESS = "_PROGRESS"
_ADDED = "_added"
_MERGED = "_merged"
_VERSION_GLOB = "[0-9]*_*"

# Spark sizes tasks by bytes, and duplicate rows compress to almost nothing. Capping the rows per
# file stops repeated rewrites from packing a huge number of duplicates into a single task.
ROWS_PER_FILE = 10_000_000


def get_batch_progress(progress: Progress) -> dict[int, int]:
    """Return the batch checksums in `progress`, excluding named metrics."""
    return {
        batch_id: checksum
        for batch_id, checksum in progress.items()
        if isinstance(batch_id, int)
    }


@dataclass(frozen=True)
class _VersionManifest:
    """A version's folder name and the relative paths of its compacted and uncompacted appends, oldest first."""

    version: str
    merged: tuple[str, ...] = ()
    appends: tuple[str, ...] = ()

    @property
    def additions(self) -> tuple[str, ...]:
        return *self.merged, *self.appends


class Table:
    """A catalog table backed by a folder of versions. Obtain instances from a `Lakehouse`."""

    def __init__(self, spark: SparkSession, name: str, folder: Folder):
        self.spark = spark
        self.name = name
        self.folder = folder
        self._in_catalog: _VersionManifest | None = None
        self._schemas: dict[str, StructType] = {}
        self._own_folders: dict[str, Folder] = {}

    def exists(self) -> bool:
        return self._contents() is not None

    def read(self) -> DataFrame:
        """Return a DataFrame pinned to the current version, and update the catalog entry for SQL queries."""
        manifest = self._existing_contents()
        self._update_catalog(manifest)
        return self._rows(manifest)

    def snapshot(self) -> DataFrame:
        """Return the current rows without accessing the catalog."""
        return self._rows(self._existing_contents())

    def progress(self) -> Progress:
        """Return the latest progress metadata recorded since the table was last replaced."""
        manifest = self._contents()
        return self._progress(manifest) if manifest else {}

    def last_batch(self) -> int | None:
        return max(get_batch_progress(self.progress()), default=None)

    def loose_appends(self) -> int:
        """Return the number of appends since the last rewrite. Each adds a folder that readers must list."""
        return len(self._existing_contents().appends)

    def settled_parts(self) -> list[DataFrame]:
        """Return one DataFrame for the base version and one for each compacted folder, oldest first."""
        manifest = self._existing_contents()
        return [
            self._read(manifest, [folder])
            for folder in self._folders(manifest)[: 1 + len(manifest.merged)]
        ]

    def create_if_missing(self, build_initial_df: Callable[[], DataFrame]) -> Table:
        """Create the table from `build_initial_df()`, which is called only if the table does not exist."""
        return self if self.exists() else self.replace(build_initial_df())

    def replace(self, df: DataFrame, progress: Progress | None = None) -> Table:
        """Create the table or overwrite its data and schema. `df` may read from this table."""
        return self._write_version(df, self._contents(), progress or {})

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        keep: int = 0,
    ) -> Table:
        """Rewrite the rows with `transform`, preserving the schema and, unless `progress` is given, the progress.

        The first `keep` entries of `settled_parts` are left untouched and are not passed to `transform`.
        """
        before = self._existing_contents()
        if not 0 <= keep <= len(before.merged) + bool(before.appends):
            raise TableError(
                f"{self.name} has nothing to rewrite after {keep} settled parts"
            )
        folders = self._folders(before)
        progress = progress or self._progress(before)
        df = transform(self._read(before, folders[keep:]))
        self._require_same_columns(df, before)
        if not keep:
            return self._write_version(df, before, progress)
        parent = folders[keep - 1] / _MERGED
        merged_folder = self._own(parent / _next_version(_find_latest_version(parent)))
        _publish(self._write_files(df.write, merged_folder, before), 0, progress)
        self._register(self._existing_contents())
        return self

    def append(self, df: DataFrame, progress: Progress | None = None) -> Table:
        """Append `df` without modifying existing files."""
        before = self._existing_contents()
        self._require_same_columns(df, before)
        folder = self._write_files(
            df.write, self._new_addition(before) / "rows", before
        )
        _publish(folder, len(before.appends) + 1, progress or self._progress(before))
        self._register(self._existing_contents())
        return self

    def append_batches(
        self, df: DataFrame, batch_column: str, progress: Mapping[int, Progress]
    ) -> Table:
        """Write `df` in a single job, then commit each batch separately.

        `progress` maps every batch, including empty ones, to the progress to record with it, in commit order.
        """
        before = self._existing_contents()
        self._require_same_columns(df, before)
        append_folder = self._write_files(
            create_batch_writer(df, batch_column), self._new_addition(before), before
        )
        batch_folders = dict(list_batch_folders(append_folder))
        try:
            for sequence, (batch_id, batch_progress) in enumerate(
                progress.items(), len(before.appends) + 1
            ):
                _publish(
                    batch_folders.get(batch_id) or append_folder / f"empty_{batch_id}",
                    sequence,
                    batch_progress,
                )
        finally:
            self._update_catalog(self._existing_contents())
        return self

    def superseded_folders(self, min_age: timedelta) -> list[str]:
        """List the versions, appends and orphaned folders of failed writes superseded at least `min_age` ago."""
        superseded, parent, appends_folder = [], self.folder, None
        while version := _find_latest_version(parent, min_age):
            superseded += [
                parent / name
                for name in sorted(parent.matches(_VERSION_GLOB))
                if name < version
            ]
            superseded += (
                [appends_folder] if appends_folder and appends_folder.exists() else []
            )
            parent, appends_folder = (
                parent / version / _MERGED,
                parent / version / _ADDED,
            )
        return [folder.path for folder in superseded]

    def expire_own_writes(self, min_age: timedelta) -> None:
        """Delete the `superseded_folders` this instance wrote. Queries older than `min_age` may lose their files.

        Folders that another run wrote or added to are kept. Current data and progress are never
        modified, so this is safe to interrupt.
        """
        superseded = tuple(f"{path}/" for path in self.superseded_folders(min_age))
        # Process parent folders first, while their children are still tracked as owned by this instance.
        for path in sorted(
            path for path in self._own_folders if f"{path}/".startswith(superseded)
        ):
            if self._is_wholly_own(self._own_folders[path]):
                self._own_folders[path].remove()
            del self._own_folders[path]

    def _own(self, new_folder: Folder) -> Folder:
        """Track a new, uniquely named folder as owned by this instance."""
        self._own_folders[new_folder.path] = new_folder
        return new_folder

    def _is_wholly_own(self, folder: Folder) -> bool:
        children = (
            folder / path for path in folder.matches(f"{{{_ADDED},{_MERGED}}}/*")
        )
        return folder.path in self._own_folders and all(
            map(self._is_wholly_own, children)
        )

    def _write_version(
        self, df: DataFrame, before: _VersionManifest | None, progress: Progress
    ) -> Table:
        version = _next_version(before and before.version)
        _publish(
            self._write_files(df.write, self._own(self.folder / version), before),
            0,
            progress,
        )
        self._schemas = {version: df.schema}
        self._register(_VersionManifest(version))
        return self

    def _new_addition(self, manifest: _VersionManifest) -> Folder:
        """Return a new append folder under a path Spark's readers ignore, so it is not read with the base version."""
        return self._own(
            self._folders(manifest)[len(manifest.merged)]
            / _ADDED
            / generate_unique_suffix()
        )

    def _write_files(
        self,
        writer: DataFrameWriter,
        new_folder: Folder,
        before: _VersionManifest | None,
    ) -> Folder:
        if self._in_catalog is None:
            self._catalog_entry()
        try:
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(new_folder.path)
            if self._contents() != before:
                raise TableError(
                    f"{self.name} was changed by another writer; nothing was stored"
                )
        except Exception:
            new_folder.remove()
            raise
        return new_folder

    def _contents(self) -> _VersionManifest | None:
        if (version := _find_latest_version(self.folder)) is None:
            return None
        merged, prefix = [], ""
        while name := _find_latest_version(
            self.folder / version / f"{prefix}{_MERGED}"
        ):
            merged.append(f"{prefix}{_MERGED}/{name}")
            prefix = f"{merged[-1]}/"
        markers = (self.folder / version).matches(f"{prefix}{_ADDED}/*/*/{_PUBLISHED}*")
        appends = sorted(
            (marker.split(f"/{_PUBLISHED}") for marker in markers),
            key=lambda pair: int(pair[1]),
        )
        return _VersionManifest(
            version, tuple(merged), tuple(path for path, _ in appends)
        )

    def _existing_contents(self) -> _VersionManifest:
        manifest = self._contents()
        if manifest is None:
            raise TableError(
                f"{self.name} has not been written under {self.folder.path}"
            )
        return manifest

    def _folders(self, manifest: _VersionManifest) -> list[Folder]:
        version_folder = self.folder / manifest.version
        return [version_folder, *(version_folder / path for path in manifest.additions)]

    def _rows(self, manifest: _VersionManifest) -> DataFrame:
        return self._read(manifest, self._folders(manifest))

    def _read(self, manifest: _VersionManifest, folders: list[Folder]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(manifest)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _progress(self, manifest: _VersionManifest) -> Progress:
        progress_file = self._folders(manifest)[-1] / _PROGRESS
        return (
            dict(json.loads(progress_file.read_file()))
            if progress_file.exists()
            else {}
        )

    def _schema(self, manifest: _VersionManifest) -> StructType:
        version = manifest.version
        schema = (
            self._schemas.get(version)
            or self.spark.read.parquet((self.folder / version).path).schema
        )
        self._schemas = {version: schema}
        return schema

    def _update_catalog(self, manifest: _VersionManifest) -> None:
        """Point the catalog entry at `manifest`, unless a newer write has already been committed."""
        if manifest == self._in_catalog:
            return
        entry = self._catalog_entry()
        if (
            entry
            and not manifest.additions
            and entry.get("location", "").endswith(f"/{manifest.version}")
        ):
            self.spark.catalog.refreshTable(self.name)
            self._in_catalog = manifest
        elif manifest == self._contents():
            self._register(manifest)

    def _catalog_entry(self) -> dict | None:
        """Return the catalog entry, if any. Raise if it points to another location, so it is never overwritten."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        entry = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        root_by_type = {
            "EXTERNAL": entry.get("location", "").rpartition("/")[0],
            "VIEW": entry.get("comment"),
        }
        if (
            not root_by_type.get(entry["type"])
            or Folder(self.spark, root_by_type[entry["type"]]).path != self.folder.path
        ):
            raise TableError(
                f"{self.name} already names a table that is not stored under {self.folder.path}"
            )
        return entry

    def _register(self, manifest: _VersionManifest) -> None:
        """Register the version as an external table or, if it has appends, as a view over its committed files."""
        sql = self.spark.sql
        catalog = self.spark.catalog
        schema = self._schema(manifest)
        table_type = (
            catalog.getTable(self.name).tableType
            if catalog.tableExists(self.name)
            else None
        )
        location = (self.folder / manifest.version).path
        if manifest.additions:
            if table_type == "EXTERNAL":
                sql(f"DROP TABLE {self.name}")
            file_globs = ",".join(f"{path}/*.parquet" for path in manifest.additions)
            query = f"SELECT * FROM parquet.{quoted(f'{location}/{{*.parquet,{file_globs}}}')}"
            sql(
                f"CREATE OR REPLACE VIEW {self.name} COMMENT :place AS {query}",
                {"place": self.folder.path},
            )
        elif table_type == "EXTERNAL" and _schema_signature(
            self.spark.table(self.name).schema
        ) == _schema_signature(schema):
            sql(
                f"ALTER TABLE {self.name} SET LOCATION :location",
                {"location": location},
            )
        else:
            if table_type:
                sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name}")
            columns_ddl = schema.toNullable().toDDL()
            sql(
                f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet LOCATION :location",
                {"location": location},
            )
        self._in_catalog = manifest

    def _require_same_columns(self, df: DataFrame, manifest: _VersionManifest) -> None:
        actual = _schema_signature(df.schema)
        expected = _schema_signature(self._schema(manifest))
        if actual != expected:
            raise SchemaError(
                f"{self.name} has columns {expected}, but the rows have {actual}"
            )


def _find_latest_version(
    parent: Folder, min_age: timedelta | None = None
) -> str | None:
    for name in parent.matches(_VERSION_GLOB):
        marker = parent / name / f"{_PUBLISHED}0"
        if marker.exists() and (
            min_age is None
            or time.time() - marker.modified_at() >= min_age.total_seconds()
        ):
            return name
    return None


def _next_version(latest: str | None) -> str:
    return f"{int(latest.partition('_')[0]) + 1 if latest else 1:08d}_{generate_unique_suffix()}"


def _publish(folder: Folder, sequence: int, progress: Progress) -> None:
    if progress:
        folder.create_file(_PROGRESS, json.dumps(list(progress.items())).encode())
    folder.create_file(f"{_PUBLISHED}{sequence}")


def _schema_signature(schema: StructType) -> list[str]:
    """Return column names and types, ignoring nullability because Parquet tables do not preserve it."""
    return [field.simpleString() for field in schema]
