"""The command line: ``python -m cupel <command> <pipeline.toml>``."""

import argparse
import logging
import signal
import threading
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cupel.config import load_pipeline_config
from cupel.errors import CupelError
from cupel.frames import create_local_df
from cupel.operators.sales import get_top_rows
from cupel.plans import audit, bronze, gold, layout, outcomes, preview, silver
from cupel.plans.discovery import METHODS
from cupel.plans.history import read_history
from cupel.plans.pipeline import Pipeline, run_pipeline, verify_pipeline
from cupel.session import build_session
from cupel.sources import tables
from cupel.streaming.watch import ingest_continuously

log = logging.getLogger(__name__)

_INGEST_FLAGS = ("root", "method", "tables", "overwrite")


def plan(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Show which files would form which table, without writing."""
    return bronze.ingest(spark, replace(pipeline.ingest, mode="dry-run"))


def sample(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Show each planned table's schema and a few records, without writing."""
    return preview.sample_tables(spark, pipeline.ingest)


def ingest(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Load the landing folder into bronze."""
    return bronze.ingest(spark, pipeline.ingest)


def watch(spark: SparkSession, pipeline: Pipeline, interval: str) -> DataFrame:
    """Keep loading files as they land, until interrupted or until a stream fails."""
    interrupted = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: interrupted.set())
    with ingest_continuously(spark, pipeline.ingest, interval) as ingestion:
        while ingestion.streams and ingestion.is_healthy() and not interrupted.is_set():
            time.sleep(1)
    return ingestion.report


def clean(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Rebuild silver from bronze."""
    schemas = pipeline.ingest.bronze_schema, pipeline.silver_schema
    return silver.load_silver(spark, *schemas, pipeline.cleaning)


def publish(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Rebuild the monthly sales from silver, and show the leading rows."""
    schemas = pipeline.silver_schema, pipeline.gold_schema
    gold.rebuild_own_sales_base(spark, pipeline.silver_schema)
    return get_top_rows(gold.build_monthly_sales(spark, *schemas))


def run(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Ingest, clean and publish, checking each layer, and log the run."""
    return run_pipeline(spark, pipeline)


def verify(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Check the stored tables of every layer."""
    return verify_pipeline(spark, pipeline)


def history(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Show what every ingest did to each table, failures and overwrites included."""
    history_df = read_history(spark, pipeline.ingest.bronze_schema)
    return history_df.orderBy("recorded_at", "table_name").withColumnRenamed(
        "status", "outcome"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for step in (plan, sample, ingest, watch, clean, publish, run, verify, history):
        command = subparsers.add_parser(
            step.__name__, help=step.__doc__, argument_default=argparse.SUPPRESS
        )
        command.set_defaults(step=step, create_schemas=False)
        command.add_argument("config", help="the pipeline's TOML file")
        command.add_argument("--root", help="the landing folder")
        command.add_argument("--method", choices=METHODS)
        command.add_argument(
            "--table", action="append", dest="tables", help="ingest only this one"
        )
        command.add_argument(
            "--overwrite", action="store_true", help="replace the bronze rows"
        )
        command.add_argument(
            "--create-schemas", action="store_true", help="create missing schemas"
        )
    subparsers.choices["watch"].add_argument("--interval", default="1 minute")

    compact = subparsers.add_parser(
        "compact", help="Rewrite a table into few, well-sized files."
    )
    compact.add_argument("table")
    compact.add_argument("--rows-per-file", type=int, default=layout.ROWS_PER_FILE)
    cluster = subparsers.add_parser("cluster", help="Rewrite a table in Z-order.")
    cluster.add_argument("table")
    cluster.add_argument("columns", nargs="+")
    cluster.add_argument("--slices", type=int, default=64)
    subparsers.add_parser(
        "roll-back", help="Undo a table's last replacement."
    ).add_argument("table")
    subparsers.add_parser(
        "unused", help="List a table's obsolete folders."
    ).add_argument("table")
    subparsers.add_parser(
        "inventory", help="List the tables of a schema."
    ).add_argument("schema")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    match args.command:
        case "compact":
            return layout.compact(spark, args.table, args.rows_per_file)
        case "cluster":
            return layout.cluster(spark, args.table, args.columns, args.slices)
        case "roll-back":
            return tables.roll_back(spark, args.table)
        case "unused":
            folders = tables.list_unused_version_dirs(spark, args.table)
            return create_local_df(
                spark, [{"folder": folder} for folder in folders], "folder string"
            )
        case "inventory":
            return audit.build_inventory(spark, args.schema)
    ingest_overrides = {
        name: value for name, value in vars(args).items() if name in _INGEST_FLAGS
    }
    pipeline = load_pipeline_config(args.config, mode="load", **ingest_overrides)
    if args.create_schemas:
        for schema in pipeline.schemas.values():
            tables.create_schema(spark, schema)
    if args.step is watch:
        return watch(spark, pipeline, args.interval)
    return args.step(spark, pipeline)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 if it, or any table or check in its report, failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    try:
        report_df = _run_command(spark or build_session(), args)
    except CupelError as exc:
        log.error("%s", exc)
        return 1
    if report_df is None:
        return 0
    rows = [row.asDict() for row in report_df.collect()]
    report_df.show(len(rows), truncate=False)
    return int(
        any(
            r.get("status") in outcomes.FAILURES or r.get("passed") is False
            for r in rows
        )
    )
