"""Whole runs over a few files that are made up for the tests: checks, feeds and second runs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import array_join

from cupel.operators.sales import GRAIN
from cupel.plans import feeds, gold
from cupel.plans.pipeline import Pipeline, run_pipeline
from cupel.plans.silver import SilverSettings, load_silver
from cupel.retail import settings
from tests.support import collect_tuples

HEADER = "order_date_key,sales_order_number,sales_order_line_number,sales_amount\n"
DATES = "date_key,calendar_year,month_number_of_year\n1,2024,1\n2,2024,2\n"


@pytest.fixture
def pipeline(workspace, landing):
    sources = {
        name.lower(): table_settings
        for name, table_settings in settings.STAR_SOURCES.items()
    }
    job = replace(
        landing.job, overrides=sources, tables=list(sources), change_feeds=True
    )
    return Pipeline(
        job, workspace.silver, workspace.gold, settings.STAR_SILVER_SETTINGS
    )


def test_failed_quality_check_blocks_gold_until_successful_run(
    spark, workspace, landing, pipeline
):
    def run_and_collect():
        not_ok_df = run_pipeline(spark, pipeline).filter("status != 'OK'")
        monthly_revenue = collect_tuples(
            gold.read_monthly_sales(spark, workspace.gold), "yyyymm", "revenue"
        )
        return (
            set(
                collect_tuples(
                    not_ok_df, "layer", "status", array_join("failed_checks", ",")
                )
            ),
            monthly_revenue,
        )

    landing.drop(
        {"DimDate.csv": DATES, "FactInternetSales/a.csv": HEADER + "1,A,1,100\n"}
    )
    assert run_and_collect() == (set(), [("202401", 100)])
    gold.build_sales_base(spark, workspace.silver)

    landing.drop({"FactInternetSales/b.csv": HEADER + "2,A,1,100\n2,B,1,5\n"})
    landing.drop({"DimProductCategory/a.json": "not json"})
    skipped_layers = {("silver", "SKIPPED", None), ("gold", "SKIPPED", None)}
    assert run_and_collect() == (
        {("bronze", "FAILED", "has_rows,sample_read"), *skipped_layers},
        [("202401", 100)],
    )

    landing.drop({"DimProductCategory/b.json": '{"product_category_key": 1}'})
    assert run_and_collect() == (set(), [("202402", 105)])

    table = f"{workspace.gold}.{gold.MONTHLY_SALES}"
    changes_df = feeds.read_changes(spark, feeds.feed_table_name(table), 0)
    gold_df = workspace.read(table)
    assert collect_tuples(changes_df, feeds.VERSION, "_change_type", "revenue") == [
        (0, "insert", 100),
        (1, "delete", 100),
        (1, "insert", 105),
    ]
    assert collect_tuples(
        feeds.replay_changes(changes_df, GRAIN), *gold_df.columns
    ) == collect_tuples(gold_df)


def test_silver_reports_keeps_and_recovers_rescued_values(spark, workspace, landing):
    landing.load({"a.csv": "id,amount\n1,10\n"})
    landing.load({"b.csv": "id,amount\n2,10.50\n3,n/a\n"})

    def load_and_collect(**options):
        silver_settings = {"t": SilverSettings(**options)}
        report_df = load_silver(
            spark, workspace.bronze, workspace.silver, silver_settings
        )
        silver_df = workspace.read(f"{workspace.silver}.t").drop("_silver_loaded_at")
        return *collect_tuples(
            report_df, "recovered_rows", "rescued_rows"
        ), collect_tuples(silver_df)

    assert load_and_collect() == ((0, 2), [(1, 10), (2, None), (3, None)])
    assert load_and_collect(wider_types="Amount decimal(22,2)", keep_rescued=True) == (
        (1, 1),
        [(1, 10, None), (2, 10.5, None), (3, None, '{"amount":"n/a"}')],
    )
