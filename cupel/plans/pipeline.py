"""Run bronze, silver and gold in one schedulable call, validating each layer before the next."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from itertools import starmap
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.errors import PreflightError, QualityError
from cupel.frames import create_local_df, union_all
from cupel.functions.columns import utc_time
from cupel.functions.lineage import INGEST_DATE
from cupel.operators.sales import GRAIN, STAR_TABLES
from cupel.plans import audit, feeds, gold, outcomes
from cupel.plans.bronze import ingest
from cupel.plans.discovery import IngestJob
from cupel.plans.loader import quarantine_table_name
from cupel.plans.silver import SilverSettings, load_silver
from cupel.session import run_in_parallel, unique_suffix
from cupel.sources import tables
from cupel.sources.tables import TableSpec

log = logging.getLogger(__name__)

RUN_LOG = "pipeline_runs"
REPORT_SCHEMA = """
    layer string, table_name string, file_count bigint, rows_written bigint, table_rows bigint,
    bad_records bigint, rescued_rows bigint, feed_version int, status string,
    failed_checks array<string>, exception string
"""
_LOGGED_FIELDS = ("layer", "table_name", "status", "table_rows")
_CHECKS_REQUIRING_ROWS = ("has_rows", "sample_read")

type Step = dict[str, Any]


@dataclass(frozen=True)
class Pipeline:
    """Pipeline configuration: ingest job, silver and gold schemas, and per-table cleaning settings.

    Attributes:
        stop_on_failure: Skip downstream layers once a table errors or fails a check. Otherwise
            failed checks are only reported, and gold is skipped only if one of its inputs errored.
        max_bad_records: Fail a bronze table whose quarantined record count exceeds this threshold.
    """

    ingest: IngestJob
    silver_schema: str
    gold_schema: str
    cleaning: Mapping[str, SilverSettings] = field(default_factory=dict)
    stop_on_failure: bool = True
    max_bad_records: int | None = None

    def __post_init__(self):
        if len(set(filter(None, self.schemas.values()))) < len(self.schemas):
            raise PreflightError("each layer needs a schema of its own")

    @property
    def schemas(self) -> dict[str, str]:
        bronze = self.ingest.bronze_schema
        return {
            "bronze": bronze,
            "silver": self.silver_schema,
            "gold": self.gold_schema,
        }


def run_pipeline(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Ingest into bronze, then rebuild silver and gold, each from its upstream layer's tables.

    Returns one row per layer and table, and appends those rows to the run log in the gold schema.
    A table that fails a check is reported as FAILED with the check's name; a table may be empty
    only if its source has no files. The lifetime value view is published if silver has customer
    and geography tables. If change feeds are enabled on the ingest job, gold gets one too. Every
    step is idempotent, so the next run completes interrupted or skipped work, even without new
    files.
    """
    job = replace(
        pipeline.ingest, load_time=pipeline.ingest.load_time or datetime.now(UTC)
    )
    pipeline = replace(pipeline, ingest=job)
    bronze_steps = [
        {**row.asDict(), "layer": "bronze"} for row in ingest(spark, job).collect()
    ]
    if job.mode == "dry-run":
        return create_local_df(spark, bronze_steps, REPORT_SCHEMA)

    steps = run_in_parallel(
        spark, partial(_check_bronze, spark, pipeline), bronze_steps
    )
    steps += _run_silver_layer(spark, pipeline, _get_failed_tables(pipeline, steps))
    steps += _run_gold_layer(spark, pipeline, _get_failed_tables(pipeline, steps))

    for step in steps:
        log.info("%s %s: %s, %s rows", *map(step.get, _LOGGED_FIELDS))
    report = create_local_df(spark, steps, REPORT_SCHEMA)
    run_columns = {"run_id": lit(unique_suffix()), "run_at": utc_time(job.load_time)}
    tables.create_schema(spark, pipeline.gold_schema)
    spec = TableSpec(comment="One row per run, layer and table")
    tables.append(
        report.withColumns(run_columns).coalesce(1),
        f"{pipeline.gold_schema}.{RUN_LOG}",
        spec,
    )
    return report


def verify_pipeline(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Run each layer's acceptance checks on all of its stored tables."""

    def verify_layer(layer: str, schema: str) -> DataFrame:
        table_names = tables.list_tables(spark, schema)
        results = audit.verify_tables(
            spark, schema, table_names, audit.LAYER_CHECKS[layer]
        )
        return results.select(lit(layer).alias("layer"), "*")

    job = pipeline.ingest
    custom_partition_tables = [
        name
        for name in tables.list_tables(spark, job.bronze_schema)
        if INGEST_DATE not in job.settings_of(name).partition_by
    ]
    is_exempt = (col("check_name") == "partitioned") & col("table_name").isin(
        custom_partition_tables
    )
    return union_all(starmap(verify_layer, pipeline.schemas.items())).filter(~is_exempt)


def _get_failed_tables(pipeline: Pipeline, steps: Sequence[Step]) -> list[str]:
    failure_statuses = (
        outcomes.FAILURES if pipeline.stop_on_failure else [outcomes.ERROR]
    )
    return sorted(
        {step["table_name"] for step in steps if step["status"] in failure_statuses}
    )


def _with_check_results(step: Step, failed_checks: list[str]) -> Step:
    status = outcomes.FAILED if failed_checks else outcomes.OK
    return step | {"status": status, "failed_checks": failed_checks}


def _build_skipped_step(
    spark: SparkSession, pipeline: Pipeline, layer: str, name: str, why: list[str]
) -> Step:
    return {
        "layer": layer,
        "table_name": name,
        "rows_written": 0,
        "table_rows": tables.count_rows(spark, f"{pipeline.schemas[layer]}.{name}"),
        "status": outcomes.SKIPPED,
        "exception": f"inputs failed: {', '.join(why)}",
    }


def _get_layer_checks(layer: str, require_rows: bool) -> list[str]:
    skipped_checks = ["partitioned", *(() if require_rows else _CHECKS_REQUIRING_ROWS)]
    return [check for check in audit.LAYER_CHECKS[layer] if check not in skipped_checks]


def _check_bronze(spark: SparkSession, pipeline: Pipeline, step: Step) -> Step:
    if step["status"] != outcomes.OK:
        return step
    table = step["table_full_name"]
    checks = _get_layer_checks("bronze", step["file_count"] > 0)
    failed_checks = audit.failed_checks(spark, table, checks, step["partition_by"])
    bad_records = tables.count_rows(spark, quarantine_table_name(table))
    if pipeline.max_bad_records is not None and bad_records > pipeline.max_bad_records:
        failed_checks.append("max_bad_records")
    return _with_check_results(step | {"bad_records": bad_records}, failed_checks)


def _run_silver_layer(
    spark: SparkSession, pipeline: Pipeline, failed_tables: list[str]
) -> list[Step]:
    job = pipeline.ingest
    schema = pipeline.silver_schema
    if failed_tables and pipeline.stop_on_failure:
        skip_table = partial(
            _build_skipped_step, spark, pipeline, "silver", why=failed_tables
        )
        return run_in_parallel(
            spark, skip_table, tables.list_tables(spark, job.bronze_schema)
        )

    def check_table(step: Step) -> Step:
        row_count = step["silver_rows"]
        step |= {"layer": "silver", "rows_written": row_count, "table_rows": row_count}
        if step["status"] != outcomes.OK:
            return step
        checks = _get_layer_checks("silver", step["bronze_rows"] > 0)
        return _with_check_results(
            step, audit.failed_checks(spark, f"{schema}.{step['table_name']}", checks)
        )

    report = load_silver(
        spark,
        job.bronze_schema,
        schema,
        pipeline.cleaning,
        job.load_time,
        count_distinct=False,
    )
    return run_in_parallel(
        spark, check_table, [row.asDict() for row in report.collect()]
    )


def _run_gold_layer(
    spark: SparkSession, pipeline: Pipeline, failed_tables: list[str]
) -> list[Step]:
    if not pipeline.stop_on_failure:
        required_tables = {
            gold.normalize_name(name) for name in (*STAR_TABLES, gold.SALES_BASE)
        }
        failed_tables = [
            name
            for name in failed_tables
            if gold.normalize_name(name) in required_tables
        ]
    if failed_tables:
        return [
            _build_skipped_step(
                spark, pipeline, "gold", gold.MONTHLY_SALES, failed_tables
            )
        ]
    publishers = {gold.MONTHLY_SALES: _publish_monthly_sales}
    if gold.SilverStar(spark, pipeline.silver_schema).has(*gold.LIFETIME_VALUE_TABLES):
        publishers[gold.LIFETIME_VALUE] = _publish_lifetime_value
    return [
        {"layer": "gold", "table_name": name}
        | outcomes.run_with_status(name, partial(publish, spark, pipeline))
        for name, publish in publishers.items()
    ]


def _publish_monthly_sales(spark: SparkSession, pipeline: Pipeline) -> Step:
    schemas = pipeline.silver_schema, pipeline.gold_schema
    table = f"{pipeline.gold_schema}.{gold.MONTHLY_SALES}"
    gold.rebuild_own_sales_base(spark, pipeline.silver_schema)
    try:
        row_count = gold.build_monthly_sales(
            spark, *schemas, pipeline.stop_on_failure
        ).count()
    except QualityError:
        unchanged_step = {
            "rows_written": 0,
            "table_rows": tables.count_rows(spark, table),
        }
        return _with_check_results(unchanged_step, ["has_rows"])
    step = {"rows_written": row_count, "table_rows": row_count}
    if pipeline.ingest.change_feeds:
        step["feed_version"] = feeds.capture_keyed_table_changes(spark, table, GRAIN)
    partition_by = gold.MONTHLY_SALES_SPEC.partition_by
    return _with_check_results(
        step,
        audit.failed_checks(spark, table, audit.LAYER_CHECKS["gold"], partition_by),
    )


def _publish_lifetime_value(spark: SparkSession, pipeline: Pipeline) -> Step:
    gold.publish_lifetime_value(spark, pipeline.silver_schema, pipeline.gold_schema)
    return {"rows_written": 0}
