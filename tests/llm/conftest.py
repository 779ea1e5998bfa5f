import pytest


@pytest.fixture(scope="module")
def spark_settings() -> dict[str, str]:
    """Use small Arrow batches so that groups and texts cross batch boundaries, as they do in large tables."""
    return {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
