"""Command-line interface: `python -m tierhouse list` and `python -m tierhouse run JOB --data DIR`."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from tierhouse.jobs import JOBS, get_job_summary
from tierhouse.session import build_session
from tierhouse.sources.lakehouse import Lakehouse
from tierhouse.sources.scratch import release_scratch


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierhouse", description="Run jobs on layered Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master",
        help="Spark master (default: the one given to spark-submit, else local)",
    )
    spark_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    spark_parser.add_argument(
        "--namespace", help="prefix of the lasting lakehouse's schema names"
    )

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[spark_parser],
        help="list old table versions that can be deleted",
    )
    superseded_parser.add_argument(
        "--root", required=True, help="folder of a lasting lakehouse"
    )
    superseded_parser.add_argument(
        "--min-age-days",
        type=float,
        default=7,
        help="since a version was replaced (default: 7)",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names that `list` shows"
    )
    run_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the raw tables as <name>.parquet",
    )
    run_parser.add_argument(
        "--root",
        help="folder of a lasting lakehouse (default: a new one in the shared scratch folder)",
    )
    run_parser.add_argument(
        "--arg",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's own argument, as text or JSON",
    )
    run_parser.add_argument(
        "--every",
        help="keep a streaming job running, with a micro-batch at this interval: '1 minute'",
    )
    run_parser.add_argument(
        "--retention-hours",
        type=float,
        help="have a streaming job remove its own writes so long after replacing them",
    )
    run_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print if there is no --output (default: 20)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(map(len, JOBS))
        for name, job in JOBS.items():
            print(f"{name:<{width}}  {get_job_summary(job)}")
        return

    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    if args.namespace and not args.root:
        parser.error("--namespace needs --root")
    if (
        args.command == "run"
        and args.every
        and "pace" not in _get_job_parameters(args.job)
    ):
        parser.error(f"--every is for streaming jobs, and {args.job} is not one")
    if args.command == "run" and args.retention_hours is not None:
        if "pace" not in _get_job_parameters(args.job) or not args.retention_hours >= 0:
            parser.error(
                "--retention-hours is for streaming jobs, and takes a number from 0 up"
            )
    for name, separator, _ in (
        job_arg.partition("=") for job_arg in getattr(args, "arg", [])
    ):
        if not separator or name not in _get_job_parameters(args.job).keys() - {
            "spark",
            "data_dir",
            "lake",
            "pace",
        }:
            parser.error(
                f"--arg takes NAME=VALUE with an argument of {args.job}, and {name!r} is not that"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    lake = Lakehouse(spark, args.root, args.namespace) if args.root else None
    if args.command == "run":
        _run(spark, lake, args)
    else:
        for path in lake.superseded_folders(timedelta(days=args.min_age_days)):
            print(path)


def _get_job_parameters(job_name: str) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(JOBS[job_name]).parameters


def _run(spark: SparkSession, lake: Lakehouse | None, args: argparse.Namespace) -> None:
    parameters = _get_job_parameters(args.job)
    job_kwargs = {"lake": lake} if "lake" in parameters else {}
    for name, value in (job_arg.split("=", 1) for job_arg in args.arg):
        job_kwargs[name] = (
            value if isinstance(parameters[name].default, str) else json.loads(value)
        )
    if "pace" in parameters:
        retention = (
            None
            if args.retention_hours is None
            else timedelta(hours=args.retention_hours)
        )
        job_kwargs["pace"] = dataclasses.replace(
            parameters["pace"].default, interval=args.every, retention=retention
        )

    result_df = JOBS[args.job](spark, args.data, **job_kwargs)
    if args.every:
        spark.streams.awaitAnyTermination()
    elif args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)
    release_scratch(spark)


if __name__ == "__main__":
    main()
