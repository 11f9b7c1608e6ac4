"""Customer analytics jobs for the retailer's web channel."""

from pyspark.sql import DataFrame, SparkSession

from cupel.frames import cast_decimals_to_double
from cupel.operators import customers, models
from cupel.operators.identity import find_duplicate_groups
from cupel.plans import gold
from cupel.retail import dataset
from cupel.workspace import Workspace

AS_OF = dataset.END_OF_ORDERS.date()
BACKTEST = models.Backtest(
    dataset.START_OF_2024.date(), dataset.MID_2024.date(), horizon_days=180
)


def _read_lines_and_dates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        dataset.read_all(spark, data_dir, ["fact_internet_sales", "dim_date"]).values()
    )


def _load_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.compute_rfm_measures(
        *_read_lines_and_dates(spark, data_dir), AS_OF
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units, orders, cost and first and last order date keys per customer."""
    sales_df = dataset.read(spark, data_dir, "fact_internet_sales")
    return cast_decimals_to_double(customers.aggregate_purchases(sales_df))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of each customer's lifetime value and location."""
    workspace = Workspace(spark)
    workspace.attach(
        workspace.silver, dataset.get_table_paths(data_dir, gold.LIFETIME_VALUE_TABLES)
    )
    return cast_decimals_to_double(
        gold.publish_lifetime_value(spark, workspace.silver, workspace.gold)
    )


def ltv_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, repeat buyers and lifetime revenue by country and state."""
    table_names = ["fact_internet_sales", "dim_customer", "dim_geography"]
    dfs = dataset.read_all(spark, data_dir, table_names)
    return cast_decimals_to_double(customers.aggregate_value_by_region(*dfs.values()))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(*_read_lines_and_dates(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM) quintile."""
    return cast_decimals_to_double(
        customers.score_rfm(_load_rfm_measures(spark, data_dir))
    )


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile boundaries for recency, frequency and monetary value."""
    return customers.approximate_rfm_percentiles(_load_rfm_measures(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their RFM measures."""
    return cast_decimals_to_double(
        models.segment_customers(_load_rfm_measures(spark, data_dir))
    )


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers inactive for more than twice their mean interval between orders."""
    return customers.flag_inactive_customers(
        *_read_lines_and_dates(spark, data_dir), AS_OF
    )


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 180 days from July 2024."""
    purchases_df = customers.get_dated_purchases(
        *_read_lines_and_dates(spark, data_dir)
    )
    return models.predict_churn(purchases_df, BACKTEST).customers


def ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual revenue per customer for the 180 days from July 2024."""
    purchases_df = customers.get_dated_purchases(
        *_read_lines_and_dates(spark, data_dir)
    )
    return cast_decimals_to_double(
        models.predict_revenue(purchases_df, BACKTEST).customers
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by an email address or phone number."""
    return find_duplicate_groups(dataset.read(spark, data_dir, "dim_customer"))
