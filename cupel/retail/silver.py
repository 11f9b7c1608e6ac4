"""Jobs that clean bronze tables and load them into silver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.frames import cast_decimals_to_double, union_all
from cupel.functions.columns import column
from cupel.functions.lineage import payload_columns
from cupel.operators import cleaning
from cupel.operators.expectations import enforce_expectations
from cupel.operators.privacy import apply_column_policies
from cupel.operators.profiling import count_values
from cupel.operators.sales import FACT_TABLES, PRODUCT_TABLES
from cupel.plans.outcomes import raise_on_error
from cupel.plans.silver import SilverSettings, load_silver, publish_silver
from cupel.retail import dataset, settings
from cupel.sources import tables
from cupel.workspace import Workspace

ALL_TABLES = (*dataset.BRONZE_TABLES, *PRODUCT_TABLES, "dim_date", "dim_geography")


def load_silver_tables(
    workspace: Workspace, data_dir: str, settings_by_table: Mapping[str, SilverSettings]
) -> None:
    """Register the given dataset tables in bronze and load them into silver."""
    workspace.attach(
        workspace.bronze, dataset.get_table_paths(data_dir, settings_by_table)
    )
    report = load_silver(
        workspace.spark,
        workspace.bronze,
        workspace.silver,
        settings_by_table,
        dataset.END_OF_ARRIVALS,
        count_distinct=False,
    )
    raise_on_error(report)


def _build_silver_table(
    spark: SparkSession, data_dir: str, name: str, table_settings: SilverSettings
) -> DataFrame:
    workspace = Workspace(spark)
    load_silver_tables(workspace, data_dir, {name: table_settings})
    return spark.table(f"{workspace.silver}.{name}")


def _publish_payload(df: DataFrame, name: str, comment: str) -> DataFrame:
    table = f"{Workspace(df.sparkSession).silver}.{name}"
    payload_df = df.select(*map(column, payload_columns(df)))
    return publish_silver(payload_df, table, comment, dataset.END_OF_ARRIVALS)


def silver_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all nine tables, deduplicating on declared or inferred keys, and report row counts."""
    workspace = Workspace(spark)
    workspace.attach(workspace.bronze, dataset.get_table_paths(data_dir, ALL_TABLES))
    report = load_silver(
        spark, workspace.bronze, workspace.silver, settings.FACT_SILVER_SETTINGS
    )
    return report.drop("recovered_rows", "rescued_rows", "exception")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, inferring the key from column names."""
    return _build_silver_table(spark, data_dir, "dim_customer", SilverSettings())


def silver_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each web order line, keyed by order and line number."""
    return _build_silver_table(
        spark, data_dir, "fact_internet_sales", SilverSettings(keys=settings.LINE_KEY)
    )


def silver_keyless_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates, all-null rows and lineage columns from the keyless stock counts table."""
    return _build_silver_table(spark, data_dir, "stock_counts", SilverSettings())


def table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open customer accounts with names and emails normalized and invalid values nulled."""
    table_settings = SilverSettings(rules=settings.CUSTOMER_RULES)
    return _build_silver_table(spark, data_dir, "dim_customer", table_settings).select(
        "customer_key", "geography_key", "full_name", "email_address", "yearly_income"
    )


def cast_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stock counts losslessly to inferred types, publish them and profile the columns."""
    typed_df = cleaning.cast_to_narrowest(dataset.read(spark, data_dir, "stock_counts"))
    return count_values(
        _publish_payload(typed_df, "stock_counts", "Stock counts with types")
    )


def expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web sales with expectations enforced and return violation counts per rule."""
    sales_df = dataset.read(spark, data_dir, "fact_internet_sales")
    valid_df, report = enforce_expectations(sales_df, settings.SALES_EXPECTATIONS)
    _publish_payload(
        valid_df, "fact_internet_sales", "Web order lines that meet the sales rules"
    )
    return report


def column_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a shareable copy of the customer table with PII masked, hashed or dropped."""
    customers = dataset.read(spark, data_dir, "dim_customer")
    table = f"{Workspace(spark).silver}.dim_customer_protected"
    spec = tables.TableSpec(
        comment="Customers with personal data masked, hashed or dropped"
    )
    tables.replace(
        apply_column_policies(
            customers, settings.CUSTOMER_POLICIES, settings.DEMO_SALT
        ),
        table,
        spec,
    )
    return spark.table(table)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue from bronze to silver, by channel and drop reason."""
    reconciliation_df = union_all(
        cleaning.reconcile_row_counts(
            dataset.read(spark, data_dir, fact_table), settings.LINE_KEY, "sales_amount"
        ).select(lit(channel).alias("channel"), "*")
        for channel, fact_table in FACT_TABLES.items()
    )
    return cast_decimals_to_double(reconciliation_df)
