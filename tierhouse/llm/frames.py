"""DataFrame and column helpers shared by the corpus operators. All of them run in the JVM."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.sources.raw import create_dataframe

ROW_STRUCT_COLUMN = "row"


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into one struct so that `working_columns` can be added without name collisions."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        *[value.alias(name) for name, value in working_columns.items()],
    )


def unpack_columns(df: DataFrame, **added: Column) -> DataFrame:
    """Restore the packed columns and append the `added` ones, which replace any with the same name."""
    names = [
        name
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in added
    ]
    original_columns = [F.col(ROW_STRUCT_COLUMN)[name].alias(name) for name in names]
    return df.select(
        *original_columns, *[value.alias(name) for name, value in added.items()]
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at each reference."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative ints.

    Each step combines the array with a shifted copy of itself, doubling the shift each time. This takes
    O(n log n) operations, whereas appending to an accumulator would copy O(n^2) elements.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        shift = F.least(F.pow(2, exponent).cast("int"), F.size(acc))
        shifted = F.concat(
            F.array_repeat(F.lit(0), shift), F.slice(acc, 1, F.size(acc) - shift)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return evaluate_once(values.cast("array<int>"), scan)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def range_join(
    df: DataFrame, value_column: str, ranges: Sequence[tuple], details_schema: str
) -> DataFrame:
    """Join each row to the range `(low, high, *details)` that satisfies `low <= value_column < high`.

    The ranges are already held on the driver, so the broadcast size is bounded. They are binned into
    a grid with as many cells as ranges, which lets Spark use a hash join.
    """
    ranges_df = create_dataframe(
        df.sparkSession, ranges, f"low bigint, high bigint, {details_schema}"
    )
    cell_width = 1 + max((high for _, high, *_ in ranges), default=0) // max(
        len(ranges), 1
    )
    low = F.col("low")
    high = F.col("high")
    value = F.col(value_column)
    cells_df = ranges_df.filter(low < high).withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(low, cell_width), integer_divide(high - 1, cell_width)
            )
        ),
    )
    join_condition = (
        (integer_divide(value, cell_width) == F.col("cell"))
        & (value >= low)
        & (value < high)
    )
    return df.join(F.broadcast(cells_df), join_condition).drop("cell", "high")


def bottom_k_sample(
    df: DataFrame, row_count: int, row_hash: Column, sample_size: int
) -> DataFrame:
    """Return the `sample_size` rows, out of `row_count`, with the lowest 64-bit `row_hash`, in hash order.

    A limit alone would send that many rows from every partition to one task, so rows are first filtered by a
    cutoff six standard deviations above the required fraction. The cutoff is raised if too few rows pass.
    """
    expected_rows = sample_size + 6 * math.sqrt(sample_size) + 20
    while expected_rows < row_count:
        candidates_df = df.filter(row_hash / 2.0**64 + 0.5 <= expected_rows / row_count)
        if candidates_df.count() >= sample_size:
            return candidates_df.orderBy(row_hash).limit(sample_size)
        expected_rows *= 2
    return df.orderBy(row_hash).limit(sample_size)
