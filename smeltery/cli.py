"""Build, catalog and query a bronze, silver and gold data lake."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from smeltery.errors import SPARK_ERRORS, error_message
from smeltery.operators.prompts import starter_examples
from smeltery.operators.runs import run_status
from smeltery.plans.answers import answer_questions, live_model
from smeltery.plans.gold import register_gold_tables
from smeltery.plans.lake import BRONZE_PREFIX, Lake
from smeltery.plans.outbox import Outbox
from smeltery.plans.output_memory import ModelOutputCache
from smeltery.plans.refresh import Refresh, RefreshFailed, refresh_lake
from smeltery.plans.refresh_requests import refresh_on_request
from smeltery.plans.silver import bronze_to_silver, load_report
from smeltery.plans.statements import run_sql
from smeltery.queries import (
    cleaning,
    lake,
    learning,
    products,
    quality,
    questions,
    runs,
)
from smeltery.session import build_session
from smeltery.sources.crawler import discover_tables
from smeltery.sources.inventory import file_inventory, list_sources
from smeltery.sources.jdbc import ingest_jdbc
from smeltery.sources.sinks import export_result
from smeltery.streaming.contacts import stream_contacts_join
from smeltery.streaming.files import FileFeed
from smeltery.streaming.ingest import ingest_incremental
from smeltery.streaming.monitoring import (
    stream_hourly_feed_metrics,
    stream_overdue_runs,
)
from smeltery.streaming.products import stream_brand_summary, stream_silver_products
from smeltery.streaming.requests import stream_example_retrieval, stream_request_outputs
from smeltery.tables import HOURLY_FEEDS, SCHEMAS

REPORTS = {
    name: report
    for module in (products, quality, runs, questions, learning, lake, cleaning)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

STREAMING_JOBS = (
    "silver-products",
    "brand-summary",
    "contacts-join",
    "hourly-landings",
    "request-outputs",
    "example-retrieval",
    "overdue-runs",
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _refresh_lake(spark: SparkSession, args: argparse.Namespace) -> Refresh:
    sources = list_sources(spark, args.bronze)
    return refresh_lake(
        spark,
        sources,
        args.lake,
        args.ingest_date,
        args.gold_source,
        args.join_map,
        keep_history=args.keep_history,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catalog bronze, then build, catalog and log silver and gold."""
    print(json.dumps(asdict(_refresh_lake(spark, args))))


def _serve_etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh once if a table of requests asks for it, and answer those with the run ids and row counts."""
    requests = spark.read.parquet(args.requests)
    # Bronze has no source folders until data lands, so fall back to a source that is reported as empty.
    sources = list_sources(spark, args.bronze) or {
        args.gold_source: f"{args.bronze}/{args.gold_source}"
    }
    return refresh_on_request(
        requests,
        sources,
        args.lake,
        args.ingest_date,
        args.gold_source,
        args.join_map,
        keep_history=args.keep_history,
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean every bronze source into a silver table and write the configured joins."""
    sources = list_sources(spark, args.bronze)
    loads = bronze_to_silver(
        spark,
        sources,
        args.lake,
        args.ingest_date,
        args.join_map,
        keep_history=args.keep_history,
    )
    return load_report(spark, loads.values())


def _crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the schema of each source in a folder and register it as a table."""
    return discover_tables(
        spark, args.folder, args.database, args.prefix, args.memory
    ).columns(spark)


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the data files in a folder."""
    return file_inventory(spark, args.folder)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the files that have landed since the last run to a bronze table."""
    ingest_incremental(
        spark,
        {args.name: FileFeed(args.folder, args.schema, args.file_format)},
        args.lake,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a live table up to date with the files that have landed since the last run."""
    feeds = {
        name: FileFeed(f"{args.landing}/{name}", schema)
        for name, schema in SCHEMAS.items()
    }
    args.lake = replace(args.lake, buckets=args.buckets)
    match args.job:
        case "silver-products":
            return stream_silver_products(spark, feeds["phone_products"], args.lake)
        case "brand-summary":
            return stream_brand_summary(spark, feeds["phone_products"], args.lake)
        case "contacts-join":
            return stream_contacts_join(
                spark,
                feeds["crm_contacts"],
                feeds["db_accounts"].read(spark),
                args.lake,
            )
        case "hourly-landings":
            return stream_hourly_feed_metrics(
                spark, {name: feeds[name] for name in HOURLY_FEEDS}, args.lake
            )
        case "request-outputs":
            return stream_request_outputs(
                spark, feeds["chat_requests"], feeds["model_outputs"], args.lake
            )
        case "example-retrieval":
            examples = feeds["prompt_examples"].read(spark)
            return stream_example_retrieval(
                spark, feeds["chat_requests"], examples, args.lake
            ).matches
        case _:
            return stream_overdue_runs(spark, feeds["run_log"], args.lake)


def _copy_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a table of a relational database into bronze."""
    properties = json.loads(args.properties or "{}")
    ingest_jdbc(
        spark,
        args.url,
        args.table,
        args.dest,
        args.split_by,
        splits=args.splits,
        properties=properties,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one read-only query on a lake's gold tables."""
    register_gold_tables(spark, args.lake)
    return run_sql(spark, args.query, args.lake.gold_database)


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a table of requests with a language model that writes SQL."""
    if args.bronze and not args.gold_source:
        raise ValueError("--refresh-from needs --gold-source.")
    register_gold_tables(spark, args.lake)
    examples = (
        spark.read.parquet(args.examples) if args.examples else starter_examples(spark)
    )
    requests = spark.read.parquet(args.requests)
    options = {"embedder": args.embedder, "time_limit": timedelta(minutes=args.minutes)}
    model = live_model(args.model)
    if args.remember:
        model = ModelOutputCache(spark, args.lake).in_front_of(model, requests)
    answers = answer_questions(requests, examples, model, args.folder, **options)
    Outbox(spark, f"{args.folder}/outbox").fill(answers)
    if args.bronze:
        answers = answers.with_refresh(lambda: _refresh_lake(spark, args))
    return answers.with_rows() if args.with_rows else answers.replies


def _response(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch one answered request's reply together with its ordered rows."""
    return Outbox(spark, f"{args.folder}/outbox").response_to(args.request_id)


def _runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show how each logged load of a lake ended."""
    return run_status(args.lake.log(spark).read()).orderBy(
        "started_at", ascending=False
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made report on a folder of input tables."""
    return REPORTS[args.name](spark, args.data_dir)


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result, instead of printing its first rows",
    )
    parser.add_argument(
        "--format", default="csv", help="format of the export (default: csv)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    def add_load_options(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--ingest-date", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
        command.add_argument(
            "--join-map",
            type=_file_text,
            metavar="FILE",
            help="JSON file that configures joins",
        )
        command.add_argument(
            "--keep-history",
            action="store_true",
            help="keep the snapshots of other dates",
        )

    refresh = add_command("refresh", _refresh)
    serve_etl = add_command("serve-etl", _serve_etl)
    for command in (refresh, serve_etl, add_command("silver", _silver)):
        command.add_argument("bronze", help="folder with one subfolder per source")
        command.add_argument("lake", type=Lake, help="root folder of the lake")
        add_load_options(command)
    for command in (refresh, serve_etl):
        command.add_argument(
            "--gold-source", required=True, help="the source that holds the products"
        )
    serve_etl.add_argument("requests", help="Parquet table of request_id and action")

    command = add_command("crawl", _crawl)
    command.add_argument("folder")
    command.add_argument("--database", default=Lake.bronze_database)
    command.add_argument("--prefix", default=BRONZE_PREFIX)
    command.add_argument(
        "--memory",
        metavar="FOLDER",
        help="where to remember files, so that later crawls skip them",
    )

    add_command("inventory", _inventory).add_argument("folder")

    command = add_command("ingest", _ingest)
    command.add_argument("folder", help="where the files land")
    command.add_argument("lake", type=Lake)
    command.add_argument("--name", required=True, help="name of the bronze table")
    command.add_argument(
        "--schema",
        required=True,
        help="columns of the files, as in 'id bigint, name string'",
    )
    command.add_argument("--file-format", default="parquet")

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "landing", help="folder with one subfolder of Parquet files per input table"
    )
    command.add_argument("lake", type=Lake)
    command.add_argument(
        "--buckets",
        type=int,
        default=Lake.buckets,
        help="key buckets of a new live table",
    )

    command = add_command("copy-table", _copy_table)
    command.add_argument("url", help="JDBC URL")
    command.add_argument("table")
    command.add_argument("dest", help="bronze folder to replace")
    command.add_argument(
        "--split-by", help="integer column on which to divide the reading"
    )
    command.add_argument("--splits", type=int, default=8, help="number of connections")
    command.add_argument(
        "--properties",
        type=_file_text,
        metavar="FILE",
        help="JSON file of connection properties",
    )

    command = add_command("sql", _sql)
    command.add_argument("lake", type=Lake)
    command.add_argument("query")

    command = add_command("ask", _ask)
    command.add_argument("lake", type=Lake)
    command.add_argument(
        "requests", help="Parquet table of request_id, action and user_message"
    )
    command.add_argument(
        "folder", help="new folder for the prompts, replies and result rows"
    )
    command.add_argument(
        "--model", type=resolve_name, required=True, metavar="MODULE:NAME"
    )
    command.add_argument("--embedder", type=resolve_name, metavar="MODULE:NAME")
    command.add_argument(
        "--minutes",
        type=float,
        default=30,
        help="time limit of each statement (default: 30)",
    )
    command.add_argument(
        "--examples", help="Parquet table of examples (default: a small built-in bank)"
    )
    command.add_argument(
        "--with-rows",
        action="store_true",
        help="give each reply together with its result rows",
    )
    command.add_argument(
        "--remember",
        action="store_true",
        help="call the model only for wordings not answered before",
    )
    command.add_argument(
        "--refresh-from",
        dest="bronze",
        help="refresh once from this folder if any request is etl",
    )
    command.add_argument(
        "--gold-source", help="the source that holds the products, for that refresh"
    )
    add_load_options(command)

    command = add_command("response", _response)
    command.add_argument("folder", help="the folder that ask has filled")
    command.add_argument("request_id", type=int)

    add_command("runs", _runs).add_argument("lake", type=Lake)

    command = add_command("report", _report)
    command.add_argument("name", choices=REPORTS, metavar="NAME")
    command.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:27}{report.__doc__.splitlines()[0]}" for name, report in REPORTS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
        if result is not None and args.output:
            export_result(result, args.output, args.format)
        elif result is not None:
            result.show(truncate=80)
    except (ValueError, RefreshFailed, *SPARK_ERRORS) as error:
        raise SystemExit(f"smeltery: {error_message(error)}") from error
