"""Publish the gold layer from the silver schema."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from cupel.errors import PreflightError, QualityError
from cupel.frames import collect_metadata, union_all
from cupel.functions.columns import any_of, null_safe_isin, quoted
from cupel.operators import customers, sales
from cupel.plans.upsert import SUPERSEDED
from cupel.sources import tables
from cupel.sources.tables import Partition, TableSpec

MONTHLY_SALES = "gold_sales_monthly"
LIFETIME_VALUE = "vw_customer_ltv"
ORDER_SKETCHES = "gold_order_sketches"
SALES_BASE = "sales_base"

LIFETIME_VALUE_TABLES = (
    "fact_internet_sales",
    "dim_date",
    "dim_customer",
    "dim_geography",
)
# Table property marking a sales base that this library built from the fact tables.
_DERIVED_PROPERTY = "cupel.derived_from_facts"

MONTHLY_SALES_SPEC = TableSpec(
    partition_by=("channel", "yyyymm"),
    comment=(
        "One row per yyyymm, channel, product_category and product_subcategory. "
        "revenue adds up sales_amount; units adds up order_quantity; "
        "orders counts distinct sales_order_number values and cannot be added across rows; "
        "gross_margin adds up each line's sales_amount minus total_product_cost; "
        "avg_order_value is revenue divided by orders."
    ),
)
LIFETIME_VALUE_COMMENT = (
    "One row per Internet customer: first and last purchase, orders, revenue, gross margin, "
    "mean days between orders, and the place on their latest record."
)

_STAR_COLUMNS = (
    *sales.GRAIN,
    *sales.LINE_VALUE_COLUMNS,
    "order_date_key",
    "date_key",
    "full_date",
    "calendar_year",
    "month_number_of_year",
    "product_key",
    "product_subcategory_key",
    "product_category_key",
    "english_product_subcategory_name",
    "english_product_category_name",
    "customer_key",
    "geography_key",
    *customers.REGION_COLUMNS,
)


def normalize_name(name: str) -> str:
    """Lowercase a name and remove its underscores."""
    return name.replace("_", "").lower()


def _standard_name(column: str) -> str:
    return next(
        (
            name
            for name in _STAR_COLUMNS
            if normalize_name(name) == normalize_name(column)
        ),
        column,
    )


def _with_standard_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(_standard_name, df.columns))


class SilverStar:
    """Reader for the sales star schema in the silver layer.

    Name matching ignores case and underscores: ``FactInternetSales.OrderDateKey`` matches
    ``fact_internet_sales.order_date_key``.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = schema
        self._tables = {
            normalize_name(name): name for name in tables.list_tables(spark, schema)
        }

    def has(self, *names: str) -> bool:
        return all(normalize_name(name) in self._tables for name in names)

    def full_name(self, name: str) -> str:
        if not self.has(name):
            raise PreflightError(f"schema {self._schema} has no table {name}")
        return f"{self._schema}.{self._tables[normalize_name(name)]}"

    def read(self, name: str) -> DataFrame:
        return _with_standard_names(tables.read(self._spark, self.full_name(name)))

    def displaced_lines(self, is_new: Column) -> list[DataFrame]:
        """Return the lines superseded by new rows in each upserted fact table, with ``channel``."""
        superseded_dfs = []
        for channel_name, fact_table in sales.FACT_TABLES.items():
            displaced_table = self.full_name(fact_table) + tables.DISPLACED_SUFFIX
            channel = lit(channel_name)
            if corrections_df := tables.read_if_exists(self._spark, displaced_table):
                new_df = (
                    _with_standard_names(corrections_df)
                    .withColumn("channel", channel)
                    .filter(is_new)
                )
                old_df = _with_standard_names(new_df.select(f"{SUPERSEDED}.*"))
                superseded_dfs.append(old_df.withColumn("channel", channel))
        return superseded_dfs

    def as_sql(self, name: str) -> str:
        """Return a SQL subquery equivalent to :meth:`read`, for use in a persistent view."""
        table = self.full_name(name)
        columns = tables.read(self._spark, table).columns
        select_list = ", ".join(
            f"{quoted(c)} AS {quoted(_standard_name(c))}" for c in columns
        )
        return f"(SELECT {select_list} FROM {tables.quote_qualified_name(table)})"

    def frames(self) -> sales.Star:
        return {name: self.read(name) for name in sales.STAR_TABLES}

    def lines(self) -> DataFrame:
        """Read the prebuilt sales base if it exists, or join the facts to their dimensions."""
        return (
            self.read(SALES_BASE)
            if self.has(SALES_BASE)
            else sales.build_sales_lines(self.frames())
        )


def build_sales_base(spark: SparkSession, silver_schema: str) -> DataFrame:
    """Materialize the joined sales lines for both channels so later gold builds skip the joins."""
    table = f"{silver_schema}.{SALES_BASE}"
    lines_df = sales.build_sales_lines(SilverStar(spark, silver_schema).frames())
    spec = TableSpec(
        (), "Sales lines with month and product names.", {_DERIVED_PROPERTY: "true"}
    )
    tables.replace(lines_df, table, spec)
    return tables.read(spark, table)


def rebuild_own_sales_base(spark: SparkSession, silver_schema: str) -> None:
    """Rebuild the sales base only if this library created it. Call this after silver changes."""
    table = f"{silver_schema}.{SALES_BASE}"
    if (
        tables.exists(spark, table)
        and _DERIVED_PROPERTY in tables.get_table_spec(spark, table).properties
    ):
        build_sales_base(spark, silver_schema)


def build_monthly_sales(
    spark: SparkSession,
    silver_schema: str,
    gold_schema: str,
    require_rows: bool = True,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the monthly sales table and return its stored rows.

    If ``require_rows`` is set, an empty result raises ``QualityError`` and leaves the published
    table unchanged.
    """
    table = f"{gold_schema}.{MONTHLY_SALES}"

    def validate_not_empty(written_df: DataFrame) -> None:
        if require_rows and written_df.isEmpty():
            raise QualityError(f"the new version of {table} has no rows")

    monthly_df = sales.aggregate_monthly_sales(SilverStar(spark, silver_schema).lines())
    tables.create_schema(spark, gold_schema)
    spec = replace(MONTHLY_SALES_SPEC, properties=properties or {})
    tables.replace(
        one_file_per_month(monthly_df), table, spec, accept=validate_not_empty
    )
    return read_monthly_sales(spark, gold_schema)


def read_monthly_sales(spark: SparkSession, gold_schema: str) -> DataFrame:
    """Read the monthly sales table with the grain columns first. Raise if it does not exist."""
    monthly_df = tables.read(spark, f"{gold_schema}.{MONTHLY_SALES}")
    return monthly_df.select(*sales.GRAIN, *sales.MEASURES)


def one_file_per_month(gold: DataFrame) -> DataFrame:
    """Repartition gold rows to write one file per (channel, yyyymm) partition.

    Each partition has one row per subcategory, so skew is not a concern.
    """
    num_partitions = gold.sparkSession.sparkContext.defaultParallelism
    return gold.repartition(num_partitions, *MONTHLY_SALES_SPEC.partition_by)


def collect_partitions(df: DataFrame) -> list[Partition]:
    """Collect the distinct (channel, yyyymm) pairs in ``df``."""
    partitions_df = df.select(*MONTHLY_SALES_SPEC.partition_by).distinct()
    return [tuple(row) for row in collect_metadata(partitions_df, "gold partitions")]


def in_partitions(partitions: Iterable[Partition]) -> Column:
    """Build a null-safe predicate matching rows whose (channel, yyyymm) is in ``partitions``."""
    by_channel = defaultdict(list)
    for channel, month in partitions:
        by_channel[channel].append(month)
    # Use simple comparisons to allow partition pruning and Parquet row group skipping.
    return any_of(
        null_safe_isin(col("channel"), [channel])
        & null_safe_isin(col("yyyymm"), months)
        for channel, months in by_channel.items()
    )


def refresh_monthly_sales(
    spark: SparkSession,
    silver_schema: str,
    gold_schema: str,
    is_new: Column,
    properties: Mapping[str, str] | None = None,
) -> list[Partition]:
    """Rebuild only the (channel, yyyymm) partitions affected by new fact rows, and return them.

    ``is_new`` selects the fact rows added since the last build. A correction also affects the
    month of the row it superseded in an upsert. Each affected partition is fully recomputed,
    because an order with both old and new lines must be counted only once.
    """
    silver = SilverStar(spark, silver_schema)
    star = silver.frames()
    changed_dfs = [
        sales.union_channels(star).filter(is_new),
        *silver.displaced_lines(is_new),
    ]
    dates_df = union_all(
        df.select("channel", "order_date_key") for df in changed_dfs
    ).distinct()
    affected_partitions = collect_partitions(
        sales.with_month(dates_df, star["dim_date"])
    )
    if affected_partitions:
        monthly_df = one_file_per_month(
            sales.aggregate_monthly_sales(
                get_lines_in_partitions(star, affected_partitions)
            )
        )
        tables.replace_partitions(
            monthly_df,
            f"{gold_schema}.{MONTHLY_SALES}",
            affected_partitions,
            properties,
        )
    return affected_partitions


def get_lines_in_partitions(
    star: sales.Star, partitions: Sequence[Partition]
) -> DataFrame:
    """Return the enriched sales lines in ``partitions``.

    Date key range filters are pushed down to the fact table scans.
    """
    date_key = col("order_date_key")
    dates_df = (
        sales.get_calendar_months(star["dim_date"]).select(date_key, "yyyymm").dropna()
    )
    month_bounds_df = dates_df.groupBy("yyyymm").agg(
        F.min(date_key).alias("first"),
        F.max(date_key).alias("last"),
        count_distinct(date_key).alias("keys"),
    )
    month_bounds = collect_metadata(month_bounds_df, "calendar months")
    pushdown_filter = any_of(
        (col("channel") == channel)
        & _build_date_key_filter(
            {month for name, month in partitions if name == channel}, month_bounds
        )
        for channel in sales.FACT_TABLES
    )
    lines_df = sales.with_month(
        sales.union_channels(star).filter(pushdown_filter), star["dim_date"]
    )
    return sales.with_product_names(lines_df.filter(in_partitions(partitions)), star)


def _build_date_key_filter(
    months: set[str | None], month_bounds: Sequence[Row]
) -> Column:
    """Build a predicate matching the date keys that could belong to ``months``.

    A null month can match any key except those in the range of a month with contiguous keys.
    """
    date_key = col("order_date_key")
    selected_bounds = (bounds for bounds in month_bounds if bounds.yyyymm in months)
    in_selected_month = any_of(
        date_key.between(bounds.first, bounds.last) for bounds in selected_bounds
    )
    if None not in months:
        return in_selected_month
    in_contiguous_month = any_of(
        date_key.between(bounds.first, bounds.last)
        for bounds in month_bounds
        if isinstance(bounds.first, int) and bounds.last - bounds.first < bounds["keys"]
    )
    return in_selected_month | date_key.isNull() | ~in_contiguous_month


def build_order_sketches(
    spark: SparkSession, silver_schema: str, gold_schema: str
) -> DataFrame:
    """Write a distinct-count sketch of order numbers per gold row and return the stored rows."""
    star = SilverStar(spark, silver_schema).frames()
    sketches_df = sales.compute_order_sketches(
        sales.enrich_lines(sales.union_channels(star), star)
    )
    table = f"{gold_schema}.{ORDER_SKETCHES}"
    tables.create_schema(spark, gold_schema)
    tables.replace(
        sketches_df, table, TableSpec(comment="Mergeable order counts per gold row.")
    )
    return tables.read(spark, table)


def publish_lifetime_value(
    spark: SparkSession, silver_schema: str, gold_schema: str
) -> DataFrame:
    """Create or replace the customer lifetime value view and smoke-test it."""
    star = SilverStar(spark, silver_schema)
    subqueries = {name: star.as_sql(name) for name in LIFETIME_VALUE_TABLES}
    sql_template = customers.build_lifetime_value_sql(star.read("dim_customer").columns)
    view = f"{gold_schema}.{LIFETIME_VALUE}"
    tables.create_schema(spark, gold_schema)
    tables.replace_view(
        spark, view, sql_template.format(**subqueries), LIFETIME_VALUE_COMMENT
    )
    view_df = tables.read(spark, view)
    # Filtering on one customer pushes the key down to the scans and avoids a full aggregation.
    for (customer_key,) in (
        star.read("fact_internet_sales").select("customer_key").dropna().take(1)
    ):
        if view_df.filter(col("customer_key") == customer_key).isEmpty():
            raise QualityError(f"{view} has no row for customer {customer_key}")
    return view_df
