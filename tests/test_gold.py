"""Tests for the gold build and customer metrics, using small datasets with known results."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.errors import PreflightError, QualityError
from cupel.functions.columns import utc_time
from cupel.operators import customers, models, sales
from cupel.plans import gold, layout
from cupel.plans.restatement import restate_sales
from cupel.plans.upsert import merge_latest
from cupel.sources import tables
from tests.support import (
    SALES_LINE_SCHEMA,
    make_df,
    get_physical_plan,
    make_star_schema,
    collect_tuples,
)

TEN, FOUR, FIVE = map(Decimal, (10, 4, 5))


@pytest.fixture
def publish(spark, workspace):
    """Return a function that writes a star schema to silver and builds gold monthly sales."""

    def build_gold(star):
        for name, df in star.items():
            tables.replace(df, f"{workspace.silver}.{name}")
        return gold.build_monthly_sales(spark, workspace.silver, workspace.gold)

    return build_gold


def test_monthly_sales_keeps_orphan_rows_and_excludes_null_cost_from_margin(spark):
    orphan_rows = [
        (99, 20240101, 1, None, 1, TEN, FOUR),
        (None, None, 1, None, 2, FIVE, None),
    ]
    star = make_star_schema(spark, orphan_rows)
    monthly_df = sales.aggregate_monthly_sales(sales.build_sales_lines(star))
    assert collect_tuples(monthly_df) == [
        (None, "Internet", None, None, 15, 3, 0, 6, None)
    ]


def test_counts_distinct_orders_per_group(spark):
    web_rows = [
        (1, 1, 1, "A", 1, TEN, FOUR),
        (1, 1, 1, "A", 1, TEN, FOUR),
        (2, 1, 1, "A", 1, TEN, FOUR),
    ]
    lines_df = sales.build_sales_lines(
        make_star_schema(spark, web_rows, trade=web_rows[:1])
    )
    assert (
        collect_tuples(sales.aggregate_monthly_sales(lines_df), "orders") == [(1,)] * 3
    )
    total_df = sales.roll_up_sales(lines_df).filter("grain = 'total'")
    assert collect_tuples(total_df, "revenue", "orders") == [(40, 1)]


def test_rollup_returns_total_row_for_empty_input(spark):
    rollup_df = sales.roll_up_sales(
        sales.build_sales_lines(make_star_schema(spark, []))
    )
    assert collect_tuples(rollup_df, "grain", "revenue", "orders") == [
        ("total", None, 0)
    ]


def test_revenue_trend_lags_by_calendar_month(spark):
    star = make_star_schema(
        spark, [(1, day, 1, "A", 1, Decimal(day), FOUR) for day in (1, 61, 367)]
    )
    trend_df = sales.compute_revenue_trend(
        sales.union_channels(star), star["dim_date"]
    ).drop("channel")
    assert collect_tuples(trend_df) == [
        ("202401", 1, None, None, 1, None),
        ("202403", 61, None, None, 62, None),
        ("202501", 367, None, 1, 367, 366.0),
    ]


def test_resolves_camel_case_table_and_column_names(spark, publish):
    def to_camel_case(name):
        return name.title().replace("_", "")

    star = make_star_schema(spark, [(1, 1, 1, "A", 2, TEN, FOUR)])
    renamed = {
        to_camel_case(name): df.toDF(*map(to_camel_case, df.columns))
        for name, df in star.items()
    }
    published = collect_tuples(publish(renamed))
    assert published == [("202401", "Internet", "Camping", "Tents", 10, 2, 1, 6, 10.0)]


def test_empty_build_fails_and_preserves_published_table(spark, workspace, publish):
    with pytest.raises(PreflightError, match="fact_internet_sales"):
        publish({})
    published = collect_tuples(
        publish(make_star_schema(spark, [(1, 1, 1, "A", 1, TEN, FOUR)]))
    )
    assert collect_tuples(publish({})) == published
    with pytest.raises(QualityError):
        publish({"fact_internet_sales": make_df(spark, SALES_LINE_SCHEMA)})
    assert collect_tuples(gold.read_monthly_sales(spark, workspace.gold)) == published
    spec = tables.get_table_spec(spark, f"{workspace.gold}.{gold.MONTHLY_SALES}")
    assert spec == gold.MONTHLY_SALES_SPEC


def test_refresh_is_idempotent_and_skips_unaffected_partitions(
    spark, workspace, publish
):
    initial_rows = [(1, day, 1, "A", 1, TEN, FOUR) for day in (1, 32, None)]
    files_before = set(publish(make_star_schema(spark, initial_rows)).inputFiles())
    new_df = make_df(
        spark,
        SALES_LINE_SCHEMA,
        [(1, day, 2, "A", 1, FIVE, FOUR) for day in (32, 9999)],
    )
    tables.append(new_df, f"{workspace.silver}.fact_internet_sales")
    for _ in range(2):
        is_new = col("customer_key") == 2
        gold.refresh_monthly_sales(spark, workspace.silver, workspace.gold, is_new)
        refreshed_df = gold.read_monthly_sales(spark, workspace.gold)
        metrics = collect_tuples(refreshed_df, "yyyymm", "revenue", "orders")
        assert metrics == [(None, 15, 1), ("202401", 10, 1), ("202402", 15, 1)]
    (unchanged_file,) = files_before & set(refreshed_df.inputFiles())
    assert "yyyymm=202401" in unchanged_file


def test_refresh_pushes_down_date_range_filters(spark, workspace, publish):
    publish(
        make_star_schema(
            spark, [(1, day, 1, "A", 1, TEN, FOUR) for day in (1, 32, 61, 999, None)]
        )
    )
    star = gold.SilverStar(spark, workspace.silver).frames()
    lines_df = gold.get_lines_in_partitions(star, [("Internet", "202402")])
    assert re.search(
        r"PushedFilters: \[[^\]]*OrEqual\(order_date_key,32\)",
        get_physical_plan(lines_df),
    )
    assert "fact_reseller_sales" not in get_physical_plan(lines_df)
    with_null_month_df = gold.get_lines_in_partitions(
        star, [("Internet", "202402"), ("Internet", None)]
    )
    assert collect_tuples(with_null_month_df, "order_date_key") == [
        (None,),
        (32,),
        (999,),
    ]
    assert re.search(
        r"fact_internet_sales.*PushedFilters: \[Or\(",
        get_physical_plan(with_null_month_df),
    )


def make_sales_batch(spark, ingest_day, *orders):
    lines_df = make_df(
        spark,
        SALES_LINE_SCHEMA,
        [(1, day, 1, order, 1, TEN, FOUR) for order, day in orders],
    )
    return lines_df.withColumn("_ingest_ts", utc_time(datetime(2024, 6, ingest_day)))


def test_refresh_removes_corrected_orders_from_previous_partitions(
    spark, workspace, publish, monkeypatch
):
    star = make_star_schema(spark, [])
    table = f"{workspace.silver}.fact_internet_sales"
    monkeypatch.setattr(type(star.pop("fact_internet_sales")), "inputFiles", None)
    merge_latest(make_sales_batch(spark, 1, ("A", 1)), table, ["sales_order_number"])
    publish(star)
    for ingest_day, day in ((2, 32), (3, 61)):
        merge_latest(
            make_sales_batch(spark, ingest_day, ("A", day)),
            table,
            ["sales_order_number"],
        )
    gold.refresh_monthly_sales(
        spark, workspace.silver, workspace.gold, F.day("_ingest_ts") > 1
    )
    refreshed_df = gold.read_monthly_sales(spark, workspace.gold)
    assert collect_tuples(refreshed_df, "yyyymm", "revenue") == [("202403", 10)]


def test_restatement_is_idempotent_and_recovers_from_interrupted_run(spark, workspace):
    for name, df in make_star_schema(spark, []).items():
        if name != "fact_internet_sales":
            tables.replace(df, f"{workspace.silver}.{name}")

    def restate(batch_df):
        schemas = workspace.silver, workspace.gold
        batches = {"fact_internet_sales": batch_df}
        keys = ["sales_order_number"]
        return sorted(
            month for _, month in restate_sales(spark, batches, keys, *schemas)
        )

    assert restate(make_sales_batch(spark, 1, ("A", 1), ("B", 100))) == [
        "202401",
        "202404",
    ]
    correction_df = make_sales_batch(spark, 2, ("A", 32), ("B", 100))
    merge_latest(
        correction_df, f"{workspace.silver}.fact_internet_sales", ["sales_order_number"]
    )
    assert restate(correction_df) == ["202401", "202402"]
    assert restate(correction_df) == []
    restated_df = gold.read_monthly_sales(spark, workspace.gold)
    assert collect_tuples(restated_df, "yyyymm", "revenue") == [
        ("202402", 10),
        ("202404", 10),
    ]


def test_externally_created_sales_base_is_not_rebuilt(spark, workspace):
    tables.replace(spark.range(3), f"{workspace.silver}.{gold.SALES_BASE}")
    gold.rebuild_own_sales_base(spark, workspace.silver)
    assert workspace.read(f"{workspace.silver}.{gold.SALES_BASE}").count() == 3


def test_refresh_supports_clustered_table(spark, workspace, publish):
    web_rows = [
        (product, day, 1, "A", 1, TEN, FOUR) for product in (1, 2) for day in (1, 32)
    ]
    published = collect_tuples(publish(make_star_schema(spark, web_rows)))
    layout.cluster(
        spark, f"{workspace.gold}.{gold.MONTHLY_SALES}", ["product_subcategory"], 2
    )
    is_new = col("order_date_key") == 1
    gold.refresh_monthly_sales(spark, workspace.silver, workspace.gold, is_new)
    assert collect_tuples(gold.read_monthly_sales(spark, workspace.gold)) == published


def test_lifetime_value_computes_average_days_between_orders(spark, workspace):
    orders = [
        (1, 1, "A"),
        (5, 1, "A"),
        (11, 1, "B"),
        (31, 1, "C"),
        (None, 1, "D"),
        (1, 2, "E"),
    ]
    star = make_star_schema(
        spark,
        [(1, day, customer, order, 1, TEN, FOUR) for day, customer, order in orders],
    )
    star["dim_customer"] = make_df(
        spark, "CustomerKey bigint, GeographyKey bigint", [(1, 1)]
    )
    geography_schema = "geography_key bigint, city string, state_province_name string, country_name string"
    star["dim_geography"] = make_df(
        spark, geography_schema, [(1, "Town", None, "Land")]
    )
    for name in gold.LIFETIME_VALUE_TABLES:
        tables.replace(star[name], f"{workspace.silver}.{name}")
    ltv_df = gold.publish_lifetime_value(spark, workspace.silver, workspace.gold)
    assert collect_tuples(
        ltv_df, "customer_key", "orders", "revenue", "avg_inter_order_days", "city"
    ) == [
        (1, 4, 50, 15.0, "Town"),
        (2, 1, 10, None, None),
    ]
    assert tables.get_table_spec(
        spark, f"{workspace.gold}.{gold.LIFETIME_VALUE}"
    ).comment


def test_customer_is_at_risk_when_inactivity_exceeds_twice_order_interval(spark):
    orders = [(1, 1), (11, 1), (1, 2), (10, 2), (1, 3)]
    star = make_star_schema(
        spark, [(1, day, customer, str(day), 1, TEN, FOUR) for day, customer in orders]
    )
    lines_df = star["fact_internet_sales"]
    dates_df = star["dim_date"]
    flagged_df = customers.flag_inactive_customers(
        lines_df, dates_df, as_of=date(2024, 1, 31)
    )
    assert collect_tuples(flagged_df, "customer_key", "at_risk") == [
        (1, False),
        (2, True),
        (3, None),
    ]


PURCHASES_SCHEMA = "customer_key bigint, full_date date, sales_amount decimal(19,4)"
BACKTEST = models.Backtest(date(2024, 2, 1), date(2024, 4, 1), horizon_days=30)


def test_revenue_predictions_do_not_leak_holdout_data(spark):
    history_rows = [(n, date(2024, 1, 1 + n % 28), Decimal(n)) for n in range(60)]
    history_rows += [(n, date(2024, 2, 10), Decimal(n + 1)) for n in range(0, 60, 3)]
    holdout_rows = [(n, BACKTEST.score_at, TEN) for n in range(0, 70, 2)]
    without_holdout, with_holdout = (
        models.predict_revenue(make_df(spark, PURCHASES_SCHEMA, rows), BACKTEST)
        for rows in (history_rows, history_rows + holdout_rows)
    )
    columns = "customer_key", "predicted_revenue"
    predictions = [
        dict(collect_tuples(result.customers, *columns))
        for result in (without_holdout, with_holdout)
    ]
    assert predictions[0] == pytest.approx(predictions[1])
    assert (
        without_holdout.quality["actual_total"],
        with_holdout.quality["actual_total"],
    ) == (0, 300)
    with pytest.raises(ValueError):
        models.Backtest(date(2024, 2, 1), date(2024, 2, 20), horizon_days=30)


def test_churn_metrics_are_computed_on_holdout_period(spark):
    lapsed_rows = [(n, date(2023, 1, 1 + n), TEN) for n in range(10)]
    active_rows = [
        (n, date(2024, month, n), TEN) for n in range(10, 20) for month in (1, 2, 3)
    ]
    holdout_rows = [(n, BACKTEST.score_at, TEN) for n in range(10)]
    purchases_df = make_df(
        spark, PURCHASES_SCHEMA, lapsed_rows + active_rows + holdout_rows
    )
    metrics = models.predict_churn(purchases_df, BACKTEST).quality
    assert (metrics["auc"], metrics["churn_rate"]) == (0.0, 0.5)


def test_models_handle_empty_or_constant_training_data(spark):
    new_customer_df = make_df(spark, PURCHASES_SCHEMA, [(1, date(2024, 3, 1), TEN)])
    churn = models.predict_churn(new_customer_df, BACKTEST)
    assert collect_tuples(churn.customers) == [(1, 31, True, 0.5)]
    assert churn.quality["auc"] is None
    revenue = models.predict_revenue(new_customer_df, BACKTEST)
    assert collect_tuples(revenue.customers, "predicted_revenue") == [(0,)]
    constant_rfm_df = make_df(
        spark, "recency_days int, frequency bigint, monetary double", [(1, 1, -1.0)] * 3
    )
    assert (
        collect_tuples(models.segment_customers(constant_rfm_df), "segment")
        == [(0,)] * 3
    )
