"""Helpers to run every job on one set of raw tables and validate the results."""

from collections import Counter
from concurrent.futures import Future
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import SparkSession

from tests.support import assert_same_table, run_concurrently, run_sql
from tierhouse.jobs import JOBS, get_reference_sql

JOB_PROPERTY = "tierhouse.job"


def run_all_jobs(spark: SparkSession, data_dir: str) -> dict[str, Future[pa.Table]]:
    """Run the jobs concurrently, which also verifies that they do not interfere with each other."""

    def run_job(job_name: str) -> pa.Table:
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, job_name)
        return JOBS[job_name](spark, data_dir).toArrow()

    return run_concurrently(JOBS, run_job)


def check_job_result(job_name: str, result: pa.Table, data_dir: str) -> None:
    if job_name in ESTIMATE_CHECKS:
        ESTIMATE_CHECKS[job_name](result.to_pylist(), data_dir)
    else:
        assert_same_table(result, run_sql(get_reference_sql(JOBS[job_name]), data_dir))


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def _check_clients_per_franchise(rows: list[dict], data_dir: str) -> None:
    exact_rows = run_sql(
        """SELECT * FROM (SELECT continent, country, count(DISTINCT customerid) AS c FROM sales_customers GROUP BY ALL)
        JOIN (SELECT country, count(DISTINCT franchiseid) AS f FROM sales_franchises GROUP BY ALL) USING (country)""",
        data_dir,
    )
    exact_counts = {
        (row["continent"], row["country"]): row for row in exact_rows.to_pylist()
    }
    assert Counter((row["continent"], row["country"]) for row in rows) == Counter(
        list(exact_counts)
    )
    for row in rows:
        clients = row["approx_clients"]
        franchises = row["approx_franchises"]
        assert_close(clients, exact_counts[row["continent"], row["country"]]["c"])
        assert_close(franchises, exact_counts[row["continent"], row["country"]]["f"])
        expected_ratio = (
            int(Fraction(100 * clients, franchises) + Fraction(1, 2)) / 100
            if franchises
            else None
        )
        assert row["clients_par_franchise"] == expected_ratio


def _check_clients_across_loads(rows: list[dict], data_dir: str) -> None:
    exact_rows = run_sql(
        """WITH loads AS (
          SELECT customerid, continent FROM sales_customers WHERE customerid IS NOT NULL
          UNION SELECT customerid, continent FROM customer_updates)
        SELECT 'continent' AS scope, continent, count(*) AS clients FROM loads GROUP BY continent
        UNION ALL SELECT 'all', NULL, count(DISTINCT customerid) FROM loads""",
        data_dir,
    )
    exact_counts = {
        (row["scope"], row["continent"]): row["clients"]
        for row in exact_rows.to_pylist()
    }
    assert Counter((row["scope"], row["continent"]) for row in rows) == Counter(
        list(exact_counts)
    )
    for row in rows:
        assert_close(
            row["approx_clients"], exact_counts[row["scope"], row["continent"]]
        )


def _check_busiest_cities(rows: list[dict], data_dir: str) -> None:
    exact_counts = Counter(
        run_sql("SELECT city FROM city_sales", data_dir)["city"].to_pylist()
    )
    total = exact_counts.total()
    estimates = {row["city"]: row["approx_rows"] for row in rows}
    assert len(estimates) == len(rows) and None not in estimates
    assert {
        city
        for city, count in exact_counts.items()
        if city is not None and count >= 0.005 * total
    } <= set(estimates)
    for city, estimate in estimates.items():
        assert exact_counts[city] >= 0.004 * total
        assert abs(estimate - exact_counts[city]) <= 0.001 * total


ESTIMATE_CHECKS = {
    "approx_clients_per_franchise": _check_clients_per_franchise,
    "approx_clients_across_loads": _check_clients_across_loads,
    "approx_busiest_cities": _check_busiest_cities,
}
