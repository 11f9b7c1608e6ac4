"""Jobs that publish and query gold-layer sales metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.frames import cast_decimals_to_double
from cupel.functions.lineage import INGEST_TIME
from cupel.operators import sales
from cupel.operators.changes import CHANGE_TYPE
from cupel.plans import feeds, gold
from cupel.plans.restatement import restate_sales
from cupel.retail import dataset, settings
from cupel.retail.silver import load_silver_tables
from cupel.sources import tables
from cupel.workspace import Workspace

LOOKUP_TABLES = ("dim_date", *sales.PRODUCT_TABLES)


def _read_star_tables(spark: SparkSession, data_dir: str) -> sales.Star:
    return dataset.read_all(spark, data_dir, sales.STAR_TABLES)


def _create_star_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark)
    workspace.attach(
        workspace.silver, dataset.get_table_paths(data_dir, sales.STAR_TABLES)
    )
    return workspace


def _create_lookup_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark)
    workspace.attach(workspace.silver, dataset.get_table_paths(data_dir, LOOKUP_TABLES))
    return workspace


def _create_fact_history_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = _create_lookup_workspace(spark, data_dir)
    workspace.attach(
        workspace.bronze, dataset.get_table_paths(data_dir, sales.FACT_TABLES.values())
    )
    return workspace


def _publish_facts_as_of(workspace: Workspace, cutoff: datetime | None) -> None:
    """Publish silver views of the fact rows ingested before ``cutoff``, or all rows if None."""
    where_clause = f"WHERE {INGEST_TIME} < TIMESTAMP_NTZ '{cutoff}'" if cutoff else ""
    for fact_table in sales.FACT_TABLES.values():
        query = f"SELECT * FROM {workspace.bronze}.{fact_table} {where_clause}"
        tables.replace_view(
            workspace.spark, f"{workspace.silver}.{fact_table}", query, "Lines so far"
        )


def _build_monthly_sales(workspace: Workspace, require_rows: bool = True) -> DataFrame:
    spark = workspace.spark
    monthly_df = gold.build_monthly_sales(
        spark, workspace.silver, workspace.gold, require_rows
    )
    return cast_decimals_to_double(monthly_df)


def gold_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return monthly sales by channel, category and subcategory."""
    return _build_monthly_sales(_create_star_workspace(spark, data_dir))


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly sales after deduplicating both fact tables and applying corrections."""
    workspace = _create_lookup_workspace(spark, data_dir)
    load_silver_tables(workspace, data_dir, settings.FACT_SILVER_SETTINGS)
    return _build_monthly_sales(workspace)


def sales_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the line-level base table that gold builds prefer over the fact tables."""
    return gold.build_sales_base(spark, _create_star_workspace(spark, data_dir).silver)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold as of December 2024, refresh it incrementally and flag the rebuilt partitions."""
    workspace = _create_fact_history_workspace(spark, data_dir)
    _publish_facts_as_of(workspace, dataset.DECEMBER_2024)
    _build_monthly_sales(workspace, require_rows=False)
    _publish_facts_as_of(workspace, None)
    is_new = dataset.in_time_range(dataset.DECEMBER_2024, None)
    affected_partitions = gold.refresh_monthly_sales(
        spark, workspace.silver, workspace.gold, is_new
    )
    monthly_df = cast_decimals_to_double(gold.read_monthly_sales(spark, workspace.gold))
    return monthly_df.withColumn("refreshed", gold.in_partitions(affected_partitions))


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches through silver into gold and flag the partitions restated by the second:
    those that gained a new or corrected sales line, and those a corrected line moved out of.
    """
    workspace = _create_lookup_workspace(spark, data_dir)
    fact_dfs = dataset.read_all(spark, data_dir, list(sales.FACT_TABLES.values()))
    for period_filter in dataset.build_period_filters(dataset.MID_2024):
        batches = {name: df.filter(period_filter) for name, df in fact_dfs.items()}
        affected_partitions = restate_sales(
            spark, batches, settings.LINE_KEY, workspace.silver, workspace.gold
        )
    monthly_df = cast_decimals_to_double(gold.read_monthly_sales(spark, workspace.gold))
    return monthly_df.withColumn("refreshed", gold.in_partitions(affected_partitions))


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of monthly sales rows inserted or updated after mid-2024."""
    workspace = _create_fact_history_workspace(spark, data_dir)
    for cutoff in (dataset.MID_2024, None):
        _publish_facts_as_of(workspace, cutoff)
        _build_monthly_sales(workspace, require_rows=False)
    table = f"{workspace.gold}.{gold.MONTHLY_SALES}"
    feed_table = f"{table}_changes"
    feeds.record_changes(spark, table, sales.GRAIN, feed_table, version=2)
    changes_df = feeds.read_changes(spark, feed_table, first=2, last=2)
    return cast_decimals_to_double(
        changes_df.select(*sales.GRAIN, *sales.MEASURES, CHANGE_TYPE)
    )


def top_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gold rows, ordered by month and then revenue, both descending."""
    monthly_df = sales.aggregate_monthly_sales(
        sales.build_sales_lines(_read_star_tables(spark, data_dir))
    )
    return cast_decimals_to_double(sales.get_top_rows(monthly_df))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gold measures to category, channel, month and total, with exact order counts."""
    lines_df = sales.build_sales_lines(_read_star_tables(spark, data_dir))
    return cast_decimals_to_double(sales.roll_up_sales(lines_df))


def approx_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order counts by year, channel and category using only the stored sketches."""
    workspace = _create_star_workspace(spark, data_dir)
    sketches_df = gold.build_order_sketches(spark, workspace.silver, workspace.gold)
    return sales.estimate_orders_from_sketches(sketches_df)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per channel with prior-month, prior-year and year-to-date values."""
    star_tables = dataset.read_all(
        spark, data_dir, [*sales.FACT_TABLES.values(), "dim_date"]
    )
    return cast_decimals_to_double(
        sales.compute_revenue_trend(
            sales.union_channels(star_tables), star_tables["dim_date"]
        )
    )


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in units per line for discounted sales by channel, category and subcategory."""
    star_tables = dataset.read_all(
        spark, data_dir, [*sales.FACT_TABLES.values(), *sales.PRODUCT_TABLES]
    )
    return sales.compute_promotion_lift(star_tables)
