"""Configure and start streaming queries over incoming Parquet files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.errors import TableError
from tierhouse.sources.folders import Folder
from tierhouse.sources.tables import Table

# Streams need explicit schemas because they may start before the first file arrives.
STREAM_SCHEMAS = {
    "sales_customers": (
        "customerid bigint, first_name string, last_name string, email string, phone string, address string,"
        " city string, postal_code string, country string, continent string, registered_at timestamp"
    ),
    "city_sales": "sale_id bigint, city string, continent string, amount bigint, sold_at timestamp, batch_no int",
    "client_feed": (
        "change_id bigint, client_id bigint, name string, email string, city string,"
        " changed_at timestamp, batch_no int"
    ),
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamConfig:
    """Batch size, trigger and retention settings for a stream.

    `max_bytes` caps the size of a micro-batch, and therefore the work lost on failure. Without an
    `interval`, the stream processes all available data and stops. With one, such as `"1 minute"`,
    it keeps running in the background and the job returns immediately.

    If `retention` is set, the stream deletes the table folders it wrote in this run once they have been
    superseded for that long, so storage and listing costs do not grow with the number of micro-batches.
    The retention period must exceed the duration of the longest query on those tables.
    """

    max_bytes: int | None = None
    interval: str | None = None
    retention: timedelta | None = None

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataStreamReader:
        reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
        return (
            reader.option("maxBytesPerTrigger", self.max_bytes)
            if self.max_bytes
            else reader
        )

    def writer(self, df: DataFrame, checkpoint: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

    def wait_for(self, query: StreamingQuery) -> None:
        if not self.interval:
            query.awaitTermination()


# Sized for a few tasks per executor on a 1,000-executor cluster.
BOUNDED_BATCH_CONFIG = StreamConfig(max_bytes=512 * 1024**3)


def read_raw_stream(
    spark: SparkSession, data_dir: str, name: str, config: StreamConfig
) -> DataFrame:
    """Read a raw table as a stream from a single file, a flat folder or a partitioned folder."""
    source = Folder(spark, f"{data_dir}/{name}.parquet")
    if not source.exists():
        raise FileNotFoundError(
            f"{data_dir} has no {name}.parquet; a stream needs at least an empty folder"
        )
    # Streaming a single file requires a glob path, while partition discovery requires a plain path.
    path = f"{data_dir}/{{{name}.parquet}}" if source.is_file() else source.path
    schema = StructType.fromDDL(STREAM_SCHEMAS[name])
    return config.reader(spark, schema).parquet(path).select(schema.names)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    config: StreamConfig,
    target_tables: Sequence[Table] = (),
) -> None:
    """Call `handler` on each micro-batch. It must be idempotent, because a batch is replayed after a failure.

    `config.retention` is applied to `target_tables` after each batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)
        if config.retention is not None:
            for table in target_tables:
                table.expire_own_writes(config.retention)

    config.wait_for(
        config.writer(df, checkpoint)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


class StreamedTable:
    """An append-only table written by a single stream through Spark's file sink, with exactly-once semantics.

    The sink tracks committed files in its own metadata log, so nothing else may write to the table.
    """

    def __init__(self, table: Table, checkpoint: str):
        if table.exists():
            raise TableError(
                f"{table.name} is kept by batch jobs and cannot take a stream"
            )
        self._spark = table.spark
        self._name = table.name
        self._path = table.folder.path
        self._checkpoint = checkpoint

    def append(self, df: DataFrame, config: StreamConfig) -> None:
        writer = (
            config.writer(df, self._checkpoint)
            .format("parquet")
            .option("path", self._path)
        )
        config.wait_for(writer.toTable(self._name))

    def read(self) -> DataFrame:
        """Return the rows committed so far."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def follow(self, config: StreamConfig) -> DataFrame:
        """Return a streaming DataFrame that reads rows as they are committed."""
        return config.reader(self._spark, self.read().schema).parquet(self._path)
