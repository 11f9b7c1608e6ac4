"""Test retail jobs with exact results against their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.retail import (
    batch_loads,
    batch_loads_sql,
    customers,
    discovery,
    discovery_sql,
    gold,
    pipelines,
    pipelines_sql,
    quality,
    silver,
    streams,
)
from tests.support import assert_matches_sql, run_duckdb_query, collect_tuples


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run the selected jobs concurrently, since Spark overhead dominates on data this small."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(job, spark, odd_dir) for job in jobs}
    pool.shutdown(cancel_futures=True)


def test_dry_run_plan(spark, odd_dir):
    plan = discovery.ingest_dry_run(spark, odd_dir)
    assert_matches_sql(
        plan.drop("path_pattern"), odd_dir, discovery_sql.INGEST_PLAN_WITHOUT_PATHS
    )
    assert all(row.path_pattern for row in plan.collect())


def test_batch_load_reports_all_tables(spark, odd_dir):
    report = batch_loads.ingest_all_batch(spark, odd_dir)
    assert_matches_sql(
        report.drop("exception"), odd_dir, batch_loads_sql.BATCH_LOAD_COUNTS
    )
    assert all(
        (row.exception is None) == (row.status == "OK") for row in report.collect()
    )


def test_full_pipeline_passes_acceptance_checks(spark, odd_dir):
    report = pipelines.acceptance_report(spark, odd_dir)
    assert report.filter("NOT passed").collect() == []
    row_count_checks = report.filter("check_name = 'has_rows'")
    assert collect_tuples(row_count_checks.groupBy("layer").count()) == [
        ("bronze", 6),
        ("gold", 2),
        ("silver", 6),
    ]
    gold_rows = run_duckdb_query(
        odd_dir, pipelines_sql.MONTHLY_SALES_FROM_FILES
    ).fetchall()
    assert collect_tuples(
        row_count_checks.filter("layer = 'gold'"), "table_name", "observed"
    ) == [
        ("gold_sales_monthly", len(gold_rows)),
        ("pipeline_runs", 6 + 6 + 1),
    ]


def test_customer_summary_is_sorted_with_null_first(spark, odd_dir):
    summary = customers.customer_summary(spark, odd_dir)
    first, *keys = [row.customer_key for row in summary.collect()]
    assert first is None
    assert keys == sorted(keys)
