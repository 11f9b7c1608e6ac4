"""End-to-end jobs that build monthly sales from landing files through bronze, silver and gold."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cupel.frames import (
    conform_to_schema,
    cast_decimals_to_double,
    create_local_df,
    materialize,
    union_all,
)
from cupel.operators.changes import CHANGE_TYPE
from cupel.plans import feeds, gold
from cupel.plans.outcomes import raise_on_error
from cupel.plans.pipeline import Pipeline, run_pipeline, verify_pipeline
from cupel.retail import settings
from cupel.retail.landing_zone import LandingZone, early_and_late_filters
from cupel.sources import tables


def _build_pipeline(zone: LandingZone) -> Pipeline:
    """Build a pipeline with non-blocking checks. Gold is empty if there are no valid sales."""
    layers = zone.job, zone.workspace.silver, zone.workspace.gold
    return Pipeline(*layers, settings.STAR_SILVER_SETTINGS, stop_on_failure=False)


def _run_and_read_gold(zone: LandingZone) -> DataFrame:
    """Run all three layers on the landed files and return the published gold table."""
    raise_on_error(run_pipeline(zone.spark, _build_pipeline(zone)))
    return gold.read_monthly_sales(zone.spark, zone.workspace.gold)


def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly sales from the landed files in a single batch run."""
    zone = LandingZone(spark, data_dir).loading_sources(
        settings.STAR_SOURCES, method="batch"
    )
    return cast_decimals_to_double(_run_and_read_gold(zone.land()))


def acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and report pass or fail for each layer's checks on every table."""
    zone = LandingZone(spark, data_dir).loading_sources(
        settings.STAR_SOURCES, method="batch"
    )
    _run_and_read_gold(zone.land())
    return verify_pipeline(spark, _build_pipeline(zone))


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gold totals for each of two scheduled runs. The second restates the first."""
    zone = LandingZone(spark, data_dir).loading_sources(
        settings.STAR_SOURCES, method="stream"
    )
    snapshots = []
    for run_no, file_filter in enumerate(early_and_late_filters(), start=1):
        totals_df = (
            _run_and_read_gold(zone.land(file_filter))
            .groupBy("channel", "yyyymm")
            .agg(
                count("*").alias("gold_rows"),
                *[
                    F.sum(name).alias(name)
                    for name in ("revenue", "units", "gross_margin")
                ],
            )
        )
        snapshots.append(
            materialize(totals_df.select(lit(run_no).alias("run_no"), "*"))
        )
    return cast_decimals_to_double(union_all(snapshots))


def verified_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline three times with blocking checks and report each run.

    The second run allows no bad records, so it stops after bronze and readers still see the first
    run's gold table. The third removes that limit and publishes the pending data.
    """
    zone = LandingZone(spark, data_dir).loading_sources(
        settings.STAR_SOURCES, method="batch"
    )
    early_filter, late_filter = early_and_late_filters()

    def run_with_checks(run_no: int, max_bad_records: int | None = None) -> DataFrame:
        pipeline = replace(
            _build_pipeline(zone), stop_on_failure=True, max_bad_records=max_bad_records
        )
        report = raise_on_error(run_pipeline(spark, pipeline))
        tables_with_files = [
            row.table_name for row in report.collect() if row.file_count
        ]
        gold_df = tables.read_if_exists(
            spark, f"{pipeline.gold_schema}.{gold.MONTHLY_SALES}"
        )
        revenue = (
            gold_df and gold_df.agg(F.sum("revenue").cast("double")).collect()[0][0]
        )
        return report.filter(
            col("table_name").isin(*tables_with_files, gold.MONTHLY_SALES)
        ).select(
            lit(run_no).alias("run_no"),
            *["layer", "table_name", "status", "bad_records", "table_rows"],
            when(col("layer") == "gold", lit(revenue).cast("double")).alias("revenue"),
        )

    zone.land(early_filter)
    first_report = run_with_checks(1)
    zone.land(late_filter)
    return union_all(
        [first_report, run_with_checks(2, max_bad_records=0), run_with_checks(3)]
    )


def layer_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze and gold change feeds for each of three scheduled runs.

    The third run finds no new files, so it emits no changes.
    """
    zone = LandingZone(spark, data_dir).loading_sources(
        settings.STAR_SOURCES, change_feeds=True
    )
    pipeline = _build_pipeline(zone)
    schema = (
        f"run_no int, table_name string, {CHANGE_TYPE} string, amount decimal(29,4)"
    )
    change_dfs = [create_local_df(spark, [], schema)]
    for run_no, file_filter in enumerate(
        [*early_and_late_filters(), lit(False)], start=1
    ):
        zone.land(file_filter)
        report = raise_on_error(run_pipeline(spark, pipeline))
        for row in report.filter("feed_version IS NOT NULL").collect():
            feed_table = feeds.feed_table_name(
                f"{pipeline.schemas[row.layer]}.{row.table_name}"
            )
            feed_df = feeds.read_changes(
                spark, feed_table, row.feed_version, row.feed_version
            )
            feed_df = feed_df.withColumnsRenamed(
                {"sales_amount": "amount", "revenue": "amount"}
            )
            label_columns = {"run_no": lit(run_no), "table_name": lit(row.table_name)}
            change_dfs.append(
                conform_to_schema(feed_df.withColumns(label_columns), schema)
            )
    return (
        union_all(change_dfs)
        .groupBy("run_no", "table_name", CHANGE_TYPE)
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").cast("double").alias("amount"),
        )
    )
