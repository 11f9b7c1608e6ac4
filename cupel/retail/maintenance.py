"""Table maintenance jobs: change data feeds and clustering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.frames import cast_decimals_to_double, materialize, union_all
from cupel.functions.lineage import payload_columns
from cupel.operators.cleaning import clean_records
from cupel.operators.zorder import SLICE
from cupel.plans import feeds, layout
from cupel.plans.silver import publish_silver
from cupel.retail import dataset
from cupel.retail.settings import drop_closed_accounts
from cupel.workspace import Workspace

CUSTOMER_KEY = ["customer_key"]


def _publish_customers(
    bronze_df: DataFrame, table: str, as_of: datetime | None
) -> None:
    latest_df = clean_records(
        bronze_df.filter(dataset.in_time_range(None, as_of)), CUSTOMER_KEY
    )
    publish_silver(
        drop_closed_accounts(latest_df), table, "Open customer accounts", as_of
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer inserts, updates and deletes since the start of 2024."""
    bronze_df = dataset.read(spark, data_dir, "dim_customer")
    table = f"{Workspace(spark).silver}.dim_customer"
    feed_table = f"{table}_changes"
    for as_of in (dataset.START_OF_2024, None):
        _publish_customers(bronze_df, table, as_of)
    feeds.record_changes(spark, table, CUSTOMER_KEY, feed_table, version=2)
    return feeds.read_changes(spark, feed_table, first=2, last=2).drop(feeds.VERSION)


def change_feed_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and total income per geography after each of three table versions.

    The summary is updated incrementally, using only the change feed.
    """
    bronze_df = dataset.read(spark, data_dir, "dim_customer")
    workspace = Workspace(spark)
    table = f"{workspace.silver}.dim_customer"
    feed_table = f"{table}_changes"
    summary_table = f"{workspace.gold}.customers_by_place"
    snapshots = []
    for version, as_of in enumerate(
        (dataset.START_OF_2023, dataset.START_OF_2024, None), start=1
    ):
        _publish_customers(bronze_df, table, as_of)
        feeds.record_changes(spark, table, CUSTOMER_KEY, feed_table, version)
        summary_df = feeds.update_summary(
            spark,
            feed_table,
            summary_table,
            version,
            by=["geography_key"],
            count_as="customers",
            sums={"total_income": "yearly_income"},
        )
        snapshots.append(
            materialize(summary_df.select(lit(version).alias("version"), "*"))
        )
    return cast_decimals_to_double(union_all(snapshots))


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order the web sales by customer and order date, and return rows with their slice number."""
    workspace = Workspace(spark)
    workspace.attach(
        workspace.bronze, dataset.get_table_paths(data_dir, ["fact_internet_sales"])
    )
    table = f"{workspace.bronze}.fact_internet_sales"
    layout.cluster(spark, table, by=["customer_key", "order_date_key"], slices=64)
    clustered_df = workspace.read(table)
    return clustered_df.select(
        *payload_columns(clustered_df), col(SLICE).alias("slice_no")
    )
