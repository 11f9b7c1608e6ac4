"""Sales measures over a star schema of two fact tables, a date dimension and a product hierarchy.

Every lookup is a left join to a column-pruned dimension, so an unmatched key yields null and never
drops a sales line. No join hints are used: Spark broadcasts a dimension only while its files are
under the session's threshold. Above that, AQE splits the partitions skewed by best sellers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    lpad,
    row_number,
    try_divide,
    when,
)

from cupel.frames import create_local_df, materialize, union_all
from cupel.functions.sketches import distinct_sketch

type Star = Mapping[str, DataFrame]

FACT_TABLES = {"Internet": "fact_internet_sales", "Reseller": "fact_reseller_sales"}
PRODUCT_TABLES = ("dim_product", "dim_product_subcategory", "dim_product_category")
STAR_TABLES = (*FACT_TABLES.values(), "dim_date", *PRODUCT_TABLES)

GRAIN = ("yyyymm", "channel", "product_category", "product_subcategory")
MEASURES = ("revenue", "units", "orders", "gross_margin", "avg_order_value")
LINE_VALUE_COLUMNS = (
    "sales_amount",
    "order_quantity",
    "sales_order_number",
    "total_product_cost",
)
# Target number of sales lines per task in stages that hold order numbers in memory.
LINES_PER_TASK = 500_000


def format_year_month(year: Column, month: Column) -> Column:
    """Format a year and month as yyyyMM, or return null if either is null."""
    return concat(year.cast("string"), lpad(month.cast("string"), 2, "0"))


def get_calendar_months(dates: DataFrame) -> DataFrame:
    """Map ``order_date_key`` to ``calendar_year``, ``yyyymm`` and a sequential ``month_no``."""
    year = col("calendar_year")
    month = col("month_number_of_year")
    return dates.select(
        col("date_key").alias("order_date_key"),
        year,
        format_year_month(year, month).alias("yyyymm"),
        (year * 12 + month).alias("month_no"),
    )


def with_month(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the month from the date dimension. Date keys are opaque, even if they look like dates."""
    return lines.join(get_calendar_months(dates), "order_date_key", "left")


def with_product_names(lines: DataFrame, star: Star) -> DataFrame:
    """Add ``product_subcategory`` and ``product_category``."""
    products = star["dim_product"].select("product_key", "product_subcategory_key")
    subcategories = star["dim_product_subcategory"].select(
        "product_subcategory_key",
        col("english_product_subcategory_name").alias("product_subcategory"),
        "product_category_key",
    )
    categories = star["dim_product_category"].select(
        "product_category_key",
        col("english_product_category_name").alias("product_category"),
    )
    return (
        lines.join(products, "product_key", "left")
        .join(subcategories, "product_subcategory_key", "left")
        .join(categories, "product_category_key", "left")
    )


def union_channels(star: Star) -> DataFrame:
    """Union both fact tables, tagging each sales line with its ``channel``."""
    return union_all(
        star[fact].withColumn("channel", lit(name))
        for name, fact in FACT_TABLES.items()
    )


def enrich_lines(lines: DataFrame, star: Star) -> DataFrame:
    """Add the month and product names to the unioned sales lines."""
    return with_product_names(with_month(lines, star["dim_date"]), star)


def build_sales_lines(star: Star) -> DataFrame:
    """Return fact rows with the gold grain columns. Union first to join each dimension once."""
    return enrich_lines(union_channels(star), star).select(*GRAIN, *LINE_VALUE_COLUMNS)


def additive_aggregates() -> list[Column]:
    """Return the additive aggregates. Lines with a null cost add to revenue but not to margin."""
    return [
        F.sum("sales_amount").alias("revenue"),
        F.sum("order_quantity").alias("units"),
        F.sum(col("sales_amount") - col("total_product_cost")).alias("gross_margin"),
    ]


def order_count() -> Column:
    """Count distinct orders exactly. Shuffling by group and order number spreads out hot keys."""
    return count_distinct("sales_order_number").alias("orders")


def with_order_value(totals: DataFrame) -> DataFrame:
    """Add the average order value (null if no orders) and put ``MEASURES`` last, in order."""
    group_cols = [name for name in totals.columns if name not in MEASURES]
    avg_order_value = try_divide(col("revenue").cast("double"), col("orders"))
    return totals.withColumn("avg_order_value", avg_order_value).select(
        *group_cols, *MEASURES
    )


def aggregate_monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate the gold measures by month, channel, category and subcategory."""
    return with_order_value(
        lines.groupBy(*GRAIN).agg(*additive_aggregates(), order_count())
    )


def get_top_rows(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top gold rows by latest month, then highest revenue, with row numbers."""
    sort_cols = [desc_nulls_last("yyyymm"), desc_nulls_last("revenue")]
    sort_cols += [asc_nulls_last(name) for name in GRAIN[1:]]
    # The unpartitioned window runs after the limit, so it processes only the top rows.
    row_no = row_number().over(Window.orderBy(*sort_cols))
    return (
        gold.orderBy(*sort_cols)
        .limit(limit)
        .select(row_no.alias("row_no"), *GRAIN, *MEASURES)
    )


def _roll_up(
    rows: DataFrame, levels: Mapping[str, str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate at 'total' and at each level, grouping by its column and all preceding ones."""
    grain_names = array(*map(lit, reversed(["total", *levels])))
    grain = grain_names[bit_count(grouping_id())]
    rollup_df = rows.rollup(*levels.values()).agg(grain.alias("grain"), *aggregates)
    # A rollup of empty input returns no rows, but dashboards still expect a grand total row.
    total_df = create_local_df(rows.sparkSession, [{"grain": "total"}], "grain string")
    return rollup_df.join(total_df, "grain", "full")


def roll_up_sales(lines: DataFrame) -> DataFrame:
    """Roll up the gold measures to the category, channel, month and total levels.

    Distinct order counts are non-additive because an order can span several groups, so at each
    grain an order is counted only in its first category. Only a few rows per category are rolled
    up, and the order numbers held per task stay bounded as the input grows.
    """
    levels = {"month": "yyyymm", "channel": "channel", "category": "product_category"}
    grain = list(levels.values())
    order_lines = count("sales_order_number").alias("order_lines")
    amounts = materialize(lines.groupBy(grain).agg(*additive_aggregates(), order_lines))
    line_count = amounts.agg(F.sum("order_lines")).collect()[0][0] or 0
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    order_counts = _count_orders_by_level(
        lines, grain, max(line_count // LINES_PER_TASK + 1, parallelism)
    )

    order_count_cols = [f"orders_{depth}" for depth in reversed(range(len(grain) + 1))]
    measure_sums = [
        F.sum(name).alias(name) for name in amounts.columns if name in MEASURES
    ]
    order_sums = [F.sum(name).alias(name) for name in order_count_cols]
    category_totals = (
        union_all([amounts, order_counts])
        .groupBy(grain)
        .agg(*measure_sums, *order_sums)
    )
    orders_at_grain = array(*map(F.sum, order_count_cols))[bit_count(grouping_id())]
    totals = _roll_up(
        category_totals, levels, [*measure_sums, orders_at_grain.alias("orders")]
    )
    return with_order_value(totals.fillna(0, ["orders"]))


def _count_orders_by_level(
    lines: DataFrame, grain: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return per-group ``orders_<n>`` counts that sum to distinct orders by the first n columns.

    Deduplicates by group and order number first, to reduce skew from frequent order numbers.
    """
    order_col = "sales_order_number"
    distinct_orders = (
        lines.filter(col(order_col).isNotNull())
        .select(*grain, order_col)
        .repartition(num_partitions, *grain, order_col)
        .distinct()
        .repartition(num_partitions, order_col)
    )
    order_window = Window.partitionBy(order_col).orderBy(*grain)
    change_depth = when(row_number().over(order_window) == 1, 0)
    for depth, name in enumerate(grain[:-1], start=1):
        change_depth = change_depth.when(
            ~col(name).eqNullSafe(lag(name).over(order_window)), depth
        )
    counts = [
        count_if(col("new_from") <= depth).alias(f"orders_{depth}")
        for depth in range(len(grain) + 1)
    ]
    return (
        distinct_orders.withColumn("new_from", change_depth.otherwise(len(grain)))
        .groupBy(grain)
        .agg(*counts)
    )


def compute_order_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HLL sketch of order numbers at the gold grain."""
    return lines.groupBy("calendar_year", *GRAIN).agg(
        count("*").alias("line_count"),
        distinct_sketch(col("sales_order_number")).alias("order_sketch"),
    )


def estimate_orders_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate order counts by category, channel, year and in total without reading sales lines."""
    levels = {
        "year": "calendar_year",
        "channel": "channel",
        "category": "product_category",
    }
    aggregates = [
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("order_sketch")).alias("approx_orders"),
    ]
    return _roll_up(sketches, levels, aggregates).fillna(
        0, ["line_count", "approx_orders"]
    )


def compute_revenue_trend(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute monthly revenue per channel with prior-month, prior-year and year-to-date values.

    The windows run over one row per month and use range frames, so a month without sales is not
    replaced by an earlier one.
    """
    monthly_revenue = (
        with_month(lines, dates)
        .filter(col("yyyymm").isNotNull())
        .groupBy("channel", "calendar_year", "month_no", "yyyymm")
        .agg(coalesce(F.sum("sales_amount"), lit(0)).alias("revenue"))
    )
    channel_window = Window.partitionBy("channel").orderBy("month_no")
    ytd_window = Window.partitionBy("channel", "calendar_year").orderBy("month_no")
    trend_df = monthly_revenue.select(
        "channel",
        "yyyymm",
        "revenue",
        F.max("revenue")
        .over(channel_window.rangeBetween(-1, -1))
        .alias("prior_month_revenue"),
        F.max("revenue")
        .over(channel_window.rangeBetween(-12, -12))
        .alias("prior_year_revenue"),
        F.sum("revenue").over(ytd_window).alias("year_to_date_revenue"),
    )
    yoy_ratio = try_divide(col("revenue").cast("double"), col("prior_year_revenue"))
    return trend_df.withColumn("yearly_growth", yoy_ratio - 1)


def compute_promotion_lift(star: Star) -> DataFrame:
    """Compare mean units of discounted and undiscounted lines per channel and subcategory.

    Lines are pre-aggregated by product, so only those totals are joined to the product dimensions.
    """
    quantity = col("order_quantity")
    discount = col("discount_pct")
    cohorts = {
        "promoted": when(discount > 0, quantity),
        "base": when(discount <= 0, quantity),
    }
    product_totals = (
        union_channels(star)
        .filter(quantity.isNotNull() & discount.isNotNull())
        .groupBy("channel", "product_key")
        .agg(
            *[
                count(units).alias(f"{cohort}_lines")
                for cohort, units in cohorts.items()
            ],
            *[
                F.sum(units).alias(f"{cohort}_units")
                for cohort, units in cohorts.items()
            ],
        )
    )
    means = {
        cohort: try_divide(F.sum(f"{cohort}_units"), F.sum(f"{cohort}_lines"))
        for cohort in cohorts
    }
    return (
        with_product_names(product_totals, star)
        .groupBy("channel", "product_category", "product_subcategory")
        .agg(
            *[F.sum(f"{cohort}_lines").alias(f"{cohort}_lines") for cohort in cohorts],
            *[mean.alias(f"{cohort}_mean_units") for cohort, mean in means.items()],
            (try_divide(means["promoted"], means["base"]) - 1).alias("lift"),
        )
    )
