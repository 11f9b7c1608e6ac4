"""Customer purchase metrics: lifetime value, retention and recency, frequency, monetary (RFM).

Sales lines can be heavily skewed towards one account, such as a guest checkout. This module
therefore uses aggregates that combine map-side and never windows over or collects a customer's lines.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    min_by,
    nullifzero,
    percentile_approx,
    posexplode,
)

from cupel.frames import null_safe_join, materialize, drop_null_rows
from cupel.functions.lineage import INGEST_TIME
from cupel.operators.quantiles import exact_quantiles
from cupel.operators.sales import with_month

RFM_MEASURES = ("recency_days", "frequency", "monetary")
REGION_COLUMNS = ("country_name", "state_province_name")

_LOCATIONS_SQL = """
SELECT latest.customer_key, place.city, place.state_province_name, place.country_name
FROM (
    SELECT customer_key, max(struct(%s geography_key)).geography_key AS geography_key
    FROM {dim_customer}
    GROUP BY customer_key
) AS latest
JOIN {dim_geography} AS place ON latest.geography_key = place.geography_key
"""

# The gaps between consecutive orders sum to the span from the first order to the last, so
# the mean gap can be computed without sorting.
_LIFETIME_VALUE_SQL = """
WITH orders AS (
    SELECT
        line.customer_key,
        line.sales_order_number,
        min(day.full_date) AS first_line,
        max(day.full_date) AS last_line,
        min(day.full_date) FILTER (WHERE line.sales_order_number IS NOT NULL) AS order_date,
        sum(line.sales_amount) AS revenue,
        sum(line.sales_amount - line.total_product_cost) AS gross_margin
    FROM {fact_internet_sales} AS line
    LEFT JOIN {dim_date} AS day ON line.order_date_key = day.date_key
    WHERE line.customer_key IS NOT NULL
    GROUP BY line.customer_key, line.sales_order_number
), lifetimes AS (
    SELECT
        customer_key,
        min(first_line) AS first_purchase,
        max(last_line) AS last_purchase,
        count(sales_order_number) AS orders,
        sum(revenue) AS revenue,
        sum(gross_margin) AS gross_margin,
        try_divide(datediff(max(order_date), min(order_date)), count(order_date) - 1)
            AS avg_inter_order_days
    FROM orders
    GROUP BY customer_key
)
SELECT * FROM lifetimes LEFT JOIN (%s) AS places USING (customer_key)
"""


def build_locations_sql(customer_columns: Sequence[str]) -> str:
    """Build SQL for each customer's current location, using the latest ingest time if available."""
    return _LOCATIONS_SQL % (
        f"{INGEST_TIME}," if INGEST_TIME in customer_columns else ""
    )


def build_lifetime_value_sql(customer_columns: Sequence[str]) -> str:
    """Build SQL for the lifetime value view, with brace placeholders for its four tables."""
    return _LIFETIME_VALUE_SQL % build_locations_sql(customer_columns)


def total_spend(amount: Column | str = "sales_amount") -> Column:
    """Return an aggregate expression for the exact sum of ``amount``, or 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0))


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate sales, units, orders, cost and first/last date keys per customer, sorted by key."""
    return (
        lines.groupBy("customer_key")
        .agg(
            F.sum("sales_amount").alias("total_sales_amount"),
            F.sum("order_quantity").alias("total_order_quantity"),
            count_distinct("sales_order_number").alias("orders"),
            F.sum("total_product_cost").alias("total_product_cost"),
            F.min("order_date_key").alias("first_order_date"),
            F.max("order_date_key").alias("last_order_date"),
        )
        .orderBy(asc_nulls_first("customer_key"))
    )


def get_dated_purchases(
    lines: DataFrame, dates: DataFrame, before: date | None = None
) -> DataFrame:
    """Return sales lines with a customer key and a date dimension match, adding ``full_date``."""
    date_filter = col("full_date") < before if before else col("full_date").isNotNull()
    order_dates = dates.filter(date_filter).select(
        col("date_key").alias("order_date_key"), "full_date"
    )
    return drop_null_rows(lines, ["customer_key"]).join(order_dates, "order_date_key")


def aggregate_value_by_region(
    lines: DataFrame, accounts: DataFrame, geography: DataFrame
) -> DataFrame:
    """Aggregate customer and repeat customer counts and total, mean and exact median spend by state."""
    locations = lines.sparkSession.sql(
        build_locations_sql(accounts.columns),
        dim_customer=accounts,
        dim_geography=geography,
    )
    # A customer has multiple distinct order numbers if and only if the min and max differ.
    is_repeat_customer = F.min("sales_order_number") < F.max("sales_order_number")
    customer_spend = materialize(
        drop_null_rows(lines, ["customer_key"])
        .groupBy("customer_key")
        .agg(total_spend().alias("value"), is_repeat_customer.alias("repeats"))
        .join(locations, "customer_key", "left")
        .select(*REGION_COLUMNS, "value", "repeats")
    )
    totals = customer_spend.groupBy(*REGION_COLUMNS).agg(
        count("*").alias("customers"),
        count_if("repeats").alias("repeat_customers"),
        F.sum("value").alias("revenue"),
        (F.sum("value").cast("double") / count("*")).alias("mean_value"),
    )
    median_expr = (col("lower") + col("upper")).cast("double") / 2
    medians = exact_quantiles(customer_spend, "value", REGION_COLUMNS, parts=2)
    medians = medians.select(*REGION_COLUMNS, median_expr.alias("median_value"))
    return null_safe_join(totals, medians, REGION_COLUMNS)


def compute_cohort_retention(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute active customers and retention by first-purchase month and months elapsed.

    Each customer's collected set is bounded by the number of calendar months, not by line count.
    """
    activity = (
        drop_null_rows(with_month(lines, dates), ["customer_key", "month_no"])
        .groupBy("customer_key")
        .agg(
            min_by("yyyymm", "month_no").alias("cohort_yyyymm"),
            F.min("month_no").alias("first_month"),
            collect_set("month_no").alias("months"),
        )
        .withColumn("month_no", explode("months"))
    )
    months_since = (col("month_no") - col("first_month")).cast("int")
    cohort_counts = activity.groupBy(
        "cohort_yyyymm", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_yyyymm"))
    return cohort_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def compute_rfm_measures(lines: DataFrame, dates: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last purchase, order count and spend per customer before ``as_of``."""
    return (
        get_dated_purchases(lines, dates, before=as_of)
        .groupBy("customer_key")
        .agg(
            datediff(lit(as_of), F.max("full_date")).alias("recency_days"),
            count_distinct("sales_order_number").alias("frequency"),
            total_spend().alias("monetary"),
        )
    )


def score_rfm(measures: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``, from 1 (worst) to ``num_buckets`` (best).

    A score is 1 plus the number of exact quantiles the value exceeds, with recency negated. Equal
    values get the same score, and no single task has to rank all customers.
    """
    measures = materialize(measures)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = measures.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quantiles = exact_quantiles(unpivoted, "merit", ["score"], num_buckets).collect()

    def compute_score(name: str) -> Column:
        above_quantile = [
            (metrics[name] > q["lower"]).cast("int")
            for q in quantiles
            if q.score == name
        ]
        return sum(above_quantile, lit(1))

    return measures.withColumns({name: compute_score(name) for name in metrics})


def approximate_rfm_percentiles(
    measures: DataFrame,
    percentiles: Sequence[int] = (20, 40, 60, 80),
    accuracy: int = 2_000,
) -> DataFrame:
    """Approximate each measure's percentiles in one pass, with rank error at most 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_exprs = [
        percentile_approx(col(name).cast("double"), fractions, accuracy).alias(name)
        for name in RFM_MEASURES
    ]
    return (
        measures.agg(count("*").alias("customers"), *percentile_exprs)
        .unpivot("customers", list(RFM_MEASURES), "measure", "cut_points")
        .select(
            "measure", "customers", posexplode("cut_points").alias("index", "cut_point")
        )
        .withColumn("pct", lit(list(percentiles))[col("index")])
        .select("measure", "pct", "customers", "cut_point")
    )


def flag_inactive_customers(
    lines: DataFrame, dates: DataFrame, as_of: date, factor: int = 2
) -> DataFrame:
    """Flag customers inactive for more than ``factor`` times their mean gap between orders."""
    orders = (
        drop_null_rows(
            get_dated_purchases(lines, dates, before=as_of), ["sales_order_number"]
        )
        .groupBy("customer_key", "sales_order_number")
        .agg(F.min("full_date").alias("order_date"))
    )
    last_order = F.max("order_date")
    gap_count = nullifzero(count("*") - 1)
    span_days = datediff(last_order, F.min("order_date"))
    days_inactive = datediff(lit(as_of), last_order)
    return orders.groupBy("customer_key").agg(
        count("*").alias("orders"),
        last_order.alias("last_order"),
        days_inactive.alias("days_silent"),
        (span_days / gap_count).alias("mean_gap_days"),
        # Use integer arithmetic on both sides so the comparison is exact at the threshold.
        (days_inactive * gap_count > span_days * factor).alias("at_risk"),
    )
