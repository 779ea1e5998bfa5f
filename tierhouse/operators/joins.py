"""Skew-safe joins against lookup tables.

Lookups are not assumed to be small. A lookup under the session's broadcast threshold is broadcast
to avoid a shuffle. Otherwise both sides are shuffled and hot keys are salted: their rows are
distributed across many tasks, and the matching lookup rows are replicated to each.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierhouse.functions.names import column, columns, quoted
from tierhouse.functions.positions import deterministic_salt
from tierhouse.operators.sketches import find_frequent_values
from tierhouse.sources.scratch import fits_broadcast

# Keys with at least this fraction of the rows are salted. Adaptive query execution can handle milder
# skew, but it relies on compressed size and so misses keys whose rows are duplicates.
HOT_KEY_THRESHOLD = 0.01

# Salts can collide when hashed to partitions. Using several per partition balances the load.
SALTS_PER_PARTITION = 4

_SALT_COL = "_salt"
_MAX_PARTITIONS = 2**31 - 1

# SQL hint equivalent of `preserve_skew_join`.
SKEW_JOIN_HINT = f"/*+ COALESCE({_MAX_PARTITIONS}) */"


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on `keys`, returning the left columns in order followed by the right side's non-key columns.

    Null keys never match unless `nulls_match` is set. Intended for aggregated data with few rows
    per key. Use `lookup_join` for data that may be skewed.
    """
    key_aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    key_pairs = [(column(key), column(alias)) for key, alias in key_aliases.items()]
    on = [
        left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(right.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a skew-safe inner, left, semi or anti `equi_join` against a lookup with few rows per key.

    If the lookup is too large to broadcast, the keys of `df` are scanned eagerly to detect hot keys.
    """
    if fits_broadcast(lookup):
        return equi_join(df, lookup, keys, how, nulls_match)

    salt_count = _salt_count_expr(df, lookup, keys)
    if salt_count is None:
        return equi_join(df, preserve_skew_join(lookup), keys, how, nulls_match)

    salted = df.withColumn(_SALT_COL, (deterministic_salt(df) % salt_count).cast("int"))
    replicated = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return equi_join(
        salted, preserve_skew_join(replicated), [*keys, _SALT_COL], how, nulls_match
    ).drop(_SALT_COL)


def select_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(columns(keys)).distinct()


def filter_matched(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in the lookup. Duplicate lookup keys do not multiply rows."""
    return lookup_join(df, select_distinct_keys(lookup, keys), keys, "left_semi")


def filter_unmatched(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `filter_matched` excludes, including those with a null key."""
    return lookup_join(df, select_distinct_keys(lookup, keys), keys, "left_anti")


def flag_matched(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's keys exist in the lookup."""
    flagged = lookup_join(
        df,
        select_distinct_keys(lookup, keys).withColumn(flag_col, F.lit(True)),
        keys,
        "left",
    )
    return flagged.withColumn(flag_col, column(flag_col).isNotNull())


def join_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine summaries with one row per key, equivalent to a null-safe full outer join.

    A summary's columns are null for keys it lacks. Needs one shuffle for any number of summaries.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(columns(keys)).agg(
        *[F.max(column(name)).alias(name) for name in measures]
    )


def preserve_skew_join(df: DataFrame) -> DataFrame:
    """Keep Spark's skew join optimization active. Apply between a join and an aggregation on its keys.

    Spark splits a skewed partition only if the join's shuffles are not shared. An adjacent
    aggregation would reuse one, silently disabling the optimization. This `coalesce` moves no
    data, but hides the output partitioning so that the shuffle is not reused.
    """
    return df.coalesce(_MAX_PARTITIONS)


def get_default_salt_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to salt every key when hot keys are unknown (streams, views)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the hot keys. The sketch yields at most 2 / HOT_KEY_THRESHOLD, regardless of row count."""
    hot_keys = find_frequent_values(
        df.select(key_hash.alias("hash")),
        "hash",
        HOT_KEY_THRESHOLD,
        HOT_KEY_THRESHOLD / 2,
    )
    return [row.hash for row in hot_keys.collect()]


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Build a SQL predicate for the hot keys of `df`, valid on either join side, or None if none need isolating."""
    types = {
        field.name: field.dataType.simpleString()
        for field in df.select(columns(keys)).schema
    }
    if fits_broadcast(df) or any("collate" in type_ for type_ in types.values()):
        return None
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast({quoted(key)} AS {type_})" for key, type_ in types.items())
    )
    hot_hashes = find_hot_key_hashes(df, F.expr(key_hash))
    return f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else None


def _salt_count_expr(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Build the per-key salt count expression, valid on either join side, or None if no salting is needed."""
    if df.isStreaming:
        return F.lit(get_default_salt_count(df.sparkSession))
    if fits_broadcast(df):
        return None
    key_hash = _join_key_hash(df, lookup, keys)
    if key_hash is None:
        return F.lit(get_default_salt_count(df.sparkSession))

    hot_hashes = find_hot_key_hashes(df, key_hash)
    if not hot_hashes:
        return None
    get_conf = df.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    salt_count = SALTS_PER_PARTITION * int(
        initial_partitions or get_conf("spark.sql.shuffle.partitions")
    )
    return F.when(key_hash.isin(hot_hashes), salt_count).otherwise(1)


def _join_key_hash(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Build a join key hash that is consistent on both sides, or None if equality depends on a cast or collation."""
    left_schema, right_schema = (
        side.select(columns(keys)).schema for side in (df, lookup)
    )
    hash_inputs = []
    for key, left_field, right_field in zip(columns(keys), left_schema, right_schema):
        type_names = {
            left_field.dataType.simpleString(),
            right_field.dataType.simpleString(),
        }
        if isinstance(left_field.dataType, IntegralType) and isinstance(
            right_field.dataType, IntegralType
        ):
            hash_inputs.append(key.cast("bigint"))
        elif len(type_names) == 1 and "collate" not in type_names.pop():
            hash_inputs.append(key)
        else:
            return None
    return F.xxhash64(*hash_inputs)
