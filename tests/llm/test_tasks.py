"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow.compute as pc
from pyspark.sql import functions as F

from tests.support import settings
from tierhouse.llm.tasks import map_chunks

MB = 1024**2


def batch_sizes(spark) -> list[int]:
    df = spark.range(40, numPartitions=1).select(
        F.repeat((F.col("id") % 10).cast("string"), MB).alias("text")
    )

    def measure_batch(batch):
        yield {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}

    return [
        size
        for (size,) in map_chunks(
            df, "text", measure_batch, "size bigint", chunk_bytes=100 * MB
        ).collect()
    ]


def test_limits_arrow_batch_size_for_long_texts(spark):
    sizes = batch_sizes(spark)
    assert sum(sizes) == 40 * MB and max(sizes) <= 9 * MB


def test_respects_batch_size_from_session_config(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(20 * MB)}):
        assert max(batch_sizes(spark)) > 9 * MB
