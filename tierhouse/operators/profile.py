"""Table profiling: per-column counts and a table checksum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.sources.raw import create_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `nb_rows`, `nb_null` and the exact non-null `nb_distinct` per `column_name`; zeros if `df` is empty.

    Unpivots the table in a single scan and partially aggregates equal values before the shuffle.
    Each data type gets its own value column, since casting to string could conflate distinct values.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    column_structs = [
        F.struct(
            F.lit(position).alias("position"),
            column(field.name).isNull().alias("is_null"),
            *[
                (
                    column(field.name)
                    if dtype == field.dataType
                    else F.lit(None).cast(dtype)
                ).alias(f"slot_{type_index}")
                for type_index, dtype in enumerate(data_types)
            ],
        )
        for position, field in enumerate(df.schema)
    ]
    unpivoted = df.select(F.inline(F.array(column_structs)))
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(
        F.count("*").alias("copies")
    )

    default_rows = [(position, True, 0) for position in range(len(column_structs))]
    zero_null_counts = create_dataframe(
        df.sparkSession, default_rows, "position int, is_null boolean, copies bigint"
    )
    return (
        value_counts.select(zero_null_counts.columns)
        .union(zero_null_counts)
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.sum("copies").alias("nb_rows"),
            F.sum(F.when(F.col("is_null"), F.col("copies"))).alias("nb_null"),
            F.count_if(~F.col("is_null")).alias("nb_distinct"),
        )
    )


def compute_table_checksum(df: DataFrame) -> DataFrame:
    """Return one row with `nb_rows` and a `checksum` of all values that is independent of row order.

    Rows are hashed as JSON because Spark's hash skips nulls, so it would miss a value shifted into
    an adjacent null column. The hashes are summed, so duplicate rows each affect the checksum.
    """
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    row_hash = F.xxhash64(F.to_json(F.struct(columns(df.columns)), json_options)).cast(
        "decimal(20,0)"
    )
    return df.agg(
        F.count("*").alias("nb_rows"),
        F.coalesce(F.sum(row_hash), F.lit(0)).alias("checksum"),
    )
