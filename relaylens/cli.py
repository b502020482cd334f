"""Command-line interface to list jobs, run a batch or streaming job, or execute SQL."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from relaylens import catalog
from relaylens.queries.sql_text import PREVIEW_ROWS, run_sql
from relaylens.session import build_session
from relaylens.sources.tables import write_table
from relaylens.streaming.feeds import BATCH_BYTES, read_feed
from relaylens.streaming.runs import StreamRun


def main(argv: Sequence[str] | None = None) -> None:
    arguments = parse_arguments(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("relaylens").setLevel(logging.INFO)
    with build_session(arguments.master) as spark:
        arguments.action(spark, arguments)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="relaylens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    run_parser = subparsers.add_parser("run", help="run a job over a data folder")
    run_parser.add_argument("job", choices=catalog.get_batch_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--explain", action="store_true", help="also print the result's plan"
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser("sql", help="run SQL text over a data folder")
    sql_parser.add_argument("text", metavar="SQL")
    sql_parser.set_defaults(action=_run_sql)

    follow_parser = subparsers.add_parser(
        "follow", help="run a streaming job on files as they arrive"
    )
    follow_parser.add_argument(
        "job", choices=catalog.get_streaming_jobs(), metavar="JOB"
    )
    follow_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per arriving table"
    )
    follow_parser.add_argument(
        "--out", required=True, help="folder for the checkpoint and the tables"
    )
    follow_parser.add_argument(
        "--every", help="such as '30 seconds'; by default, catch up and stop"
    )
    follow_parser.add_argument(
        "--batch-bytes", default=str(BATCH_BYTES), help="the most input per batch"
    )
    follow_parser.add_argument(
        "--state-partitions", type=int, help="tasks that share the state, for good"
    )
    follow_parser.set_defaults(action=_run_streaming_job)

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--out", help="folder for 'result' and the job's other tables"
        )
    for subparser in (run_parser, sql_parser, follow_parser):
        subparser.add_argument(
            "--set",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an option of the job, or a :NAME in the SQL; VALUE is JSON or plain text",
        )

    arguments = parser.parse_args(argv)
    if "job" in arguments:
        job = (catalog.get_batch_jobs() | catalog.get_streaming_jobs())[arguments.job]
        if (
            unknown_options := dict(arguments.set).keys()
            - inspect.signature(job).parameters.keys()
        ):
            parser.error(
                f"{arguments.job} has no option {', '.join(sorted(unknown_options))}"
            )
    return arguments


def _parse_key_value(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs() -> None:
    for command, jobs in (
        ("run", catalog.get_batch_jobs()),
        ("follow", catalog.get_streaming_jobs()),
    ):
        print(f"Jobs to {command}:")
        for name, job in jobs.items():
            print(f"  {name:<38}{catalog.get_job_description(job)}")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = catalog.get_batch_jobs()[arguments.job]
    options = dict(arguments.set)
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = arguments.out
    result = job(spark, arguments.data, **options)
    if arguments.explain:
        result.explain("formatted")
    if arguments.out:
        result = write_table(result, f"{arguments.out}/result")
    result.show(PREVIEW_ROWS)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = run_sql(spark, arguments.text, arguments.data, dict(arguments.set))
    if arguments.out:
        write_table(result, f"{arguments.out}/result")


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = catalog.get_streaming_jobs()[arguments.job]
    read_options = {"maxBytesPerTrigger": arguments.batch_bytes}
    tables = catalog.get_source_tables(job)
    streams = [
        read_feed(spark, table, f"{arguments.inbox}/{table}", **read_options)
        for table in tables
    ]
    run = StreamRun(arguments.out, arguments.every, arguments.state_partitions)
    job(*streams, run, **dict(arguments.set)).show(PREVIEW_ROWS)
