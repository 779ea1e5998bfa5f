"""Registry of jobs by name, used by the CLI and by tools that iterate over all jobs."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tierhouse.plans.clients import feed, history, merges, reports, snapshots
from tierhouse.plans.kpi import breakdowns, diagnostics, estimates
from tierhouse.plans.medallion import quality, refresh
from tierhouse.plans.sales import loads, lookup, views, weekly
from tierhouse.streaming import customers as customer_streams
from tierhouse.streaming import feed as feed_streams
from tierhouse.streaming import sales as sales_streams

Job = Callable[..., DataFrame]

_MODULES = (
    *(refresh, quality),
    *(breakdowns, diagnostics, estimates),
    *(views, lookup, loads, weekly),
    *(merges, reports, feed, history, snapshots),
    *(customer_streams, sales_streams, feed_streams),
)

# A job is a public function defined in one of these modules whose first parameters are `spark, data_dir`.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the raw tables, or None if it has none (as with estimates)."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
