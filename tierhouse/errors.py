"""Exceptions raised when a job aborts. None of them leaves a table partially updated."""


class TierhouseError(Exception):
    """Base class for Tierhouse exceptions."""


class SchemaError(TierhouseError):
    """A DataFrame is missing a required column or does not match the target table's schema."""


class MergeConflictError(TierhouseError):
    """Multiple source rows match the same target row, making the upsert ambiguous."""


class TableError(TierhouseError):
    """A table is missing, is not owned by this lakehouse, or was modified concurrently during a write."""


class LateBatchError(TierhouseError):
    """A batch arrived late or changed after it was applied, so the expected result can no longer be produced."""


class AuditError(TierhouseError):
    """A stored table does not reconcile with its source data."""
