"""The ingest: from a landing folder to one bronze table per source."""

from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.frames import create_local_df, materialize, union_all
from cupel.plans import history, outcomes
from cupel.plans.discovery import IngestJob, TablePlan, find_sources, plan_tables
from cupel.plans.loader import TableLoader
from cupel.session import run_in_parallel
from cupel.sources.landing import FileSet
from cupel.streaming.files import BatchListener, TableStream

REPORT_SCHEMA = """
    table_name string, table_full_name string, file_count bigint, format string,
    files_skipped bigint, path_pattern string, options map<string, string>,
    partition_by array<string>, operation string, rows_written bigint, table_rows bigint,
    feed_version int, status string, exception string
"""


def ingest(
    spark: SparkSession, job: IngestJob, on_batch: BatchListener | None = None
) -> DataFrame:
    """Plan or load every table of a landing folder, and report one row per table.

    A failed preflight raises before anything is written. After that, a table that fails gets the
    status ERROR and the others go on. The report is also added to the ingest's history. A dry run
    reports SKIPPED throughout and records nothing.
    """
    job = replace(job, load_time=job.load_time or datetime.now(UTC))

    def process_table(plan: TablePlan) -> dict[str, Any]:
        if job.mode == "dry-run":
            return build_initial_report_row(plan) | {"status": outcomes.SKIPPED}
        result = outcomes.run_with_status(
            plan.full_name, lambda: _load_table(spark, job, plan, on_batch)
        )
        return build_initial_report_row(plan) | result

    plans = plan_tables(spark, job, keep_listing=job.mode == "load")
    report_rows = run_in_parallel(spark, process_table, plans)
    if job.mode == "load":
        history.record_run(
            spark, job.bronze_schema, job.method, job.load_time, report_rows
        )
    report_df = create_local_df(spark, report_rows, REPORT_SCHEMA)
    return (
        report_df
        if job.max_tables is None
        else union_all([report_df, _report_tables_over_cap(spark, job)])
    )


def build_initial_report_row(plan: TablePlan) -> dict[str, Any]:
    """Build a table's report row from its plan, before any data is loaded."""
    primary_format = (plan.formats_present or plan.formats)[0]
    return {
        "table_name": plan.name,
        "table_full_name": plan.full_name,
        "file_count": plan.file_counts.total(),
        "format": primary_format,
        "files_skipped": plan.files_skipped,
        "path_pattern": plan.path_pattern,
        "options": plan.settings.options(primary_format),
        "partition_by": list(plan.settings.partition_by),
        "rows_written": 0,
        "table_rows": 0,
    }


def _load_table(
    spark: SparkSession, job: IngestJob, plan: TablePlan, on_batch: BatchListener | None
) -> dict[str, Any]:
    loader = TableLoader(spark, job, plan)
    if job.method == "stream":
        # This stream only processes the backlog, so all micro-batches can share one file listing.
        loader.plan = replace(plan, files=plan.files.listed())
        TableStream(spark, loader, on_batch=on_batch).query.awaitTermination()
    elif plan.formats_present:
        loader.load(plan.files, plan.formats_present)
    return loader.finish()


def _report_tables_over_cap(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Report tables excluded by ``max_tables``. The result is unbounded, so it is not collected."""
    sources_df = find_sources(FileSet.under(spark, job.root), job)
    return materialize(
        sources_df.filter(col("status") == outcomes.OVER_CAP)
        .groupBy("table_name", "status")
        .agg(F.sum("file_count").alias("file_count"))
    )
