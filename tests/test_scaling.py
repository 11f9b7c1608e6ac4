"""Test distributed algorithms against local references and check query plans for scalability."""

import math
import random
import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from cupel import session
from cupel.errors import LimitExceededError, PreflightError
from cupel.frames import collect_bounded, materialize
from cupel.operators import cleaning, components, sales
from cupel.operators.identity import build_shared_contact_edges
from cupel.operators.quantiles import exact_quantiles
from cupel.retail import (
    batch_loads,
    customers,
    dataset,
    gold,
    quality,
    settings,
    silver,
)
from cupel.sources import landing
from cupel.sources.archive import list_archive
from tests.support import make_df, get_physical_plan, collect_tuples


@pytest.mark.parametrize("accuracy", [20, 20_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randrange(10**6) for _ in range(5000)],
        "tied": [rng.choice([0, 0, 0, 1, 2]) for _ in range(1000)],
        "beyond doubles": [2**60 + n for n in range(100)],
        "single": [7],
        None: [1, 2],
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "name string, value bigint", pairs).repartition(7)
    actual = exact_quantiles(
        df, "value", ["name"], parts=4, accuracy=accuracy
    ).collect()
    assert len(actual) == 3 * len(groups)
    for name, quartile, lower, upper in actual:
        sorted_values = sorted(groups[name])
        rank = len(sorted_values) * quartile / 4
        assert (lower, upper) == (
            sorted_values[math.ceil(rank) - 1],
            sorted_values[math.floor(rank)],
        )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    expected = [range(300), range(1000, 1200), range(2000, 2002)]
    edges = [(n, n + 1) for n in range(299)] + [(1100, n) for n in expected[1]]
    edges += [(2001, 2000), (2000, 2001), (3000, 3000)]
    labels_df = components.connected_components(make_df(spark, "a int, b int", edges))
    actual = labels_df.groupBy("label").agg(sort_array(collect_list("node"))).collect()
    assert sorted(nodes for _, nodes in actual) == list(map(list, expected))
    assert materialize_spy.call_count < 40


def test_hot_product_key_triggers_skew_join_without_broadcast(
    spark, sample_dir, configure
):
    star = dataset.read_all(spark, sample_dir, sales.STAR_TABLES)
    skewed_key = expr("if(sales_order_line_number = 1, 1001, product_key)")
    skewed_df = (
        star["fact_internet_sales"].withColumn("product_key", skewed_key).repartition(8)
    )
    star["fact_internet_sales"] = materialize(skewed_df)
    expected = collect_tuples(
        sales.aggregate_monthly_sales(sales.build_sales_lines(star))
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    monthly_df = sales.aggregate_monthly_sales(sales.build_sales_lines(star))
    assert collect_tuples(monthly_df) == expected
    assert re.search(r"Join\(skew=true\) \[product_key", get_physical_plan(monthly_df))


@pytest.mark.parametrize(
    "job",
    [
        batch_loads.record_hash_dedupe,
        customers.churn_signals,
        customers.cohort_retention,
        customers.customer_summary,
        gold.promo_lift,
        gold.sales_rollup,
        gold.sales_trend,
        gold.top_sales_preview,
        quality.candidate_keys,
        quality.star_integrity,
        silver.layer_reconciliation,
    ],
)
def test_plans_use_partial_aggregation_without_python_udfs_or_cross_joins(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "partial_" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_low_cardinality_groups_avoid_full_shuffle(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files = landing.route_files(
        list_archive(dataset.read(spark, sample_dir, dataset.LANDING_ARCHIVE))
    )
    assert "hashpartitioning" not in get_physical_plan(landing.with_table_totals(files))
    scores = spark.range(100).selectExpr("id % 3 AS score", "id AS merit")
    plan = get_physical_plan(exact_quantiles(scores, "merit", ["score"], parts=5))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rollup_aggregates_before_expand(spark, sample_dir):
    assert re.search(
        r"Expand .*\n.*HashAggregate",
        get_physical_plan(gold.sales_rollup(spark, sample_dir)),
    )


def test_rollup_order_count_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 10)
    line_count = 30 * spark.sparkContext.defaultParallelism
    lines = spark.range(line_count).selectExpr(
        "nullif(string(id % 3), '0') AS yyyymm",
        "nullif(string(id % 2), '0') AS channel",
        "nullif(string(id % 5), '0') AS product_category",
        "if(id = 0, NULL, string(id div 7)) AS sales_order_number",
        "id AS sales_amount",
        "1 AS order_quantity",
        "1 AS total_product_cost",
    )
    grain = sales.GRAIN[:3]
    expected = lines.rollup(*grain).agg(F.sum("sales_amount"), sales.order_count())
    rollup_df = sales.roll_up_sales(lines)
    partition_counts = re.findall(
        r"hashpartitioning\(.*sales_order_number#\d+, (\d+)\)",
        get_physical_plan(rollup_df),
    )
    assert set(partition_counts) == {str(line_count // 10)}
    assert collect_tuples(rollup_df, *grain, "revenue", "orders") == collect_tuples(
        expected
    )


def test_gold_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(gold.top_sales_preview(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("_ingest|customer_key|list_price", plan)


def test_cleaning_by_key_shuffles_once_and_pushes_down_filters(spark, sample_dir):
    lines = dataset.read(spark, sample_dir, "fact_internet_sales")
    plan = get_physical_plan(cleaning.clean_records(lines, settings.LINE_KEY))
    assert plan.count("Exchange") == 1
    assert (
        "partial_max" in plan
        and "PushedFilters: [IsNotNull(sales_order_number)" in plan
    )


def test_contact_edges_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        build_shared_contact_edges(dataset.read(spark, sample_dir, "dim_customer"))
    )
    assert re.search(r"WindowGroupLimit .* 6, Partial", plan)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(LimitExceededError):
        collect_bounded(spark.range(4), 3, "rows")


def test_materialize_writes_to_shared_dir(spark):
    path, *_ = materialize(spark.range(1)).inputFiles()
    assert session.get_shared_dir(spark).removeprefix("file:") in path


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PreflightError, match=session.SHARED_DIR_CONFIG_KEY):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_codegen_method_limit_allows_jit_compilation(spark):
    new_session = spark.newSession()
    session.apply_defaults(new_session)
    assert int(new_session.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
