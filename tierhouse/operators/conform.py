"""Conform DataFrames to a target schema and separate valid rows from rejected ones."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.errors import SchemaError
from tierhouse.functions.names import column

REASON_COL = "reason"


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `SchemaError` if `df` lacks any column in `names`. Matching is case-insensitive, as in Spark SQL."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise SchemaError(f"missing columns {missing}; the rows have {df.columns}")


def conform(
    df: DataFrame, keep_cols: Iterable[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `keep_cols` in order and apply `rename`. Values and duplicate rows are preserved."""
    keep_cols, rename = list(keep_cols), rename or {}
    require_columns(df, keep_cols)
    if invalid_renames := [name for name in rename if name not in keep_cols]:
        raise SchemaError(
            f"cannot rename {invalid_renames}: not among the kept columns {keep_cols}"
        )
    return df.select([column(name).alias(rename.get(name, name)) for name in keep_cols])


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema` by name. Extra columns are dropped."""
    require_columns(df, schema.names)
    return df.to(schema.toNullable())


def first_failure_reason(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    (reason, condition), *remaining = failure_conditions.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        remaining,
        F.when(condition, reason),
    )


def split_by_reason(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null `reason`) and rejected rows. Only rejected rows keep the `reason` column."""
    return df.filter(F.isnull(REASON_COL)).drop(REASON_COL), df.filter(
        F.isnotnull(REASON_COL)
    )
