"""Jobs that look at the landing folder and write no table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, try_element_at

from cupel.plans import preview
from cupel.retail import dataset
from cupel.retail.landing_zone import LandingZone
from cupel.sources import landing
from cupel.sources.archive import list_archive
from cupel.sources.landing import FileSet

log = logging.getLogger(__name__)

MAX_TABLES = 12


def _list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSet.under(spark, LandingZone(spark, data_dir).land().job.root).listing()


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visible file of the landing folder, with its size and whether it can be ingested."""
    files_df = _list_landing_files(spark, data_dir)
    log.info(
        "found %d files, of which %d are supported",
        *landing.count_files(files_df).collect()[0]
    )
    return files_df.drop("landed_at")


def route_by_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each data file to a target table derived from its filename."""
    routed_df = landing.with_table_totals(
        landing.route_files(_list_landing_files(spark, data_dir), "filename")
    )
    return routed_df.select("rel_path", "table_name", "file_count", "format")


def route_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map data files to target tables by folder (the default) and flag those a load would skip."""
    routed_df = landing.with_table_totals(
        landing.route_files(_list_landing_files(spark, data_dir), "folder")
    )
    is_skipped = (col("ext") != col("format")).alias("skipped")
    return routed_df.select(
        "rel_path", "source", "table_name", "file_count", "format", is_skipped
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each source a stable, unique table name and apply the twelve-table limit."""
    files_df = list_archive(dataset.read(spark, data_dir, dataset.LANDING_ARCHIVE))
    sources_df = landing.separate_collisions(
        landing.summarize_sources(landing.route_files(files_df))
    )
    status_df = landing.apply_table_limit(sources_df, MAX_TABLES)
    return status_df.select("source", "base_name", "table_name", "file_count", "status")


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion plan: files, format, read options and partitioning per table."""

    def get_option(name: str) -> Column:
        return try_element_at("options", lit(name))

    plan_df = LandingZone(spark, data_dir).land().ingest()
    return plan_df.select(
        "table_name",
        "file_count",
        "format",
        get_option("delimiter").alias("delimiter"),
        get_option("multiline").cast("boolean").alias("multiline"),
        get_option("inferschema").cast("boolean").alias("infer_schema"),
        array_join("partition_by", ",").alias("partition_by"),
        "status",
        "rows_written",
        "path_pattern",
    )


def dry_run_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned table's schema and three sample records to verify it is readable."""
    return preview.sample_tables(spark, LandingZone(spark, data_dir).land().job)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every CSV column in the landing folder."""
    return preview.infer_csv_column_types(
        spark, LandingZone(spark, data_dir).land().job
    )


def infer_json_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every JSON field in the landing folder, nested ones included."""
    return preview.infer_json_field_types(
        spark, LandingZone(spark, data_dir).land().job
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift for each CSV table, using its first file as the baseline."""
    zone = LandingZone(spark, data_dir).land()
    return preview.detect_header_drift(
        preview.read_csv_headers(spark, zone.job), zone.archive
    )
