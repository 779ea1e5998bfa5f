"""Helpers for quoting identifiers and referencing columns by their exact names."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return `name` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named exactly `name`. Plain `F.col` would parse a dot as struct field access."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all named columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return reduce(and_, (col.isNotNull() for col in columns(names)))
