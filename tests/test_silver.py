"""Test silver-layer cleaning, keys, expectations, merges, change feeds and load history."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.errors import QualityError
from cupel.operators import cleaning, dedupe
from cupel.operators.changes import compute_change_feed
from cupel.operators.expectations import Expectation, enforce_expectations
from cupel.operators.profiling import find_near_keys
from cupel.plans import audit, feeds
from cupel.plans.silver import SilverSettings, load_silver
from cupel.plans.upsert import MergeCounts, merge_latest
from cupel.sources import tables
from tests.support import make_df, collect_tuples

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))
CUSTOMER_VERSIONS_SCHEMA = "customer_id int, name string, _ingest_ts timestamp_ntz"
DIRTY_ROWS = [
    (1, "old", JAN),
    (1, "old", JAN),
    (1, None, FEB),
    (2, "a", JAN),
    (2, "b", JAN),
    (None, "keyless", JAN),
    (None, None, JAN),
]


@pytest.fixture
def load(spark, workspace):
    """Write DataFrames as bronze tables, run the silver load and return its report by table."""

    def run_load(settings=None, **bronze_tables):
        for name, df in bronze_tables.items():
            tables.replace(df, f"{workspace.bronze}.{name}")
        report = load_silver(spark, workspace.bronze, workspace.silver, settings, MAR)
        return {row.table_name: row for row in report.collect()}

    return run_load


def test_load_keeps_entire_latest_record_per_key(spark, workspace, load):
    report = load(
        t=make_df(spark, CUSTOMER_VERSIONS_SCHEMA, DIRTY_ROWS),
        empty=make_df(spark, CUSTOMER_VERSIONS_SCHEMA),
    )
    assert report["t"][1:6] == ("customer_id", 7, 5, 2, "OK")
    assert report["empty"][1:6] == ("customer_id", 0, 0, 0, "OK")
    assert collect_tuples(workspace.read(f"{workspace.silver}.t")) == [
        (1, None, MAR),
        (2, "b", MAR),
    ]
    assert load() == report


def test_cleaning_is_idempotent(spark):
    for keys in (["customer_id"], [], ["name", "customer_id"]):
        cleaned_df = cleaning.clean_records(
            make_df(spark, CUSTOMER_VERSIONS_SCHEMA, DIRTY_ROWS), keys
        )
        assert collect_tuples(
            cleaning.clean_records(cleaned_df, keys)
        ) == collect_tuples(cleaned_df)


def test_cleaning_supports_map_columns(spark):
    rows = [(1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1}), (1, {"c": 0})]
    df = make_df(spark, "id int, m map<string, int>", rows)
    assert cleaning.clean_records(df, []).count() == 2
    assert collect_tuples(cleaning.clean_records(df, ["id"])) == [(1, {"c": 0})]


def test_min_key_share_rejects_low_cardinality_key(spark, load):
    df = spark.range(100).select(
        (col("id") % 2 == 0).alias("paid"), col("id").alias("n")
    )
    report = load(
        {"guarded": SilverSettings(min_key_share=0.95)}, trusting=df, guarded=df
    )
    assert (report["trusting"].key_columns, report["trusting"].silver_rows) == (
        "paid",
        2,
    )
    assert (report["guarded"].key_columns, report["guarded"].silver_rows) == (None, 100)


def test_failed_expectation_preserves_table_without_blocking_others(
    spark, workspace, load
):
    load(t=make_df(spark, CUSTOMER_VERSIONS_SCHEMA, DIRTY_ROWS[:1]))
    strict_settings = SilverSettings(
        expectations=[Expectation("named", "name <> ''", "fail")]
    )
    cast_settings = SilverSettings(
        cast_types=True, rules=[lambda df: df.filter("n > 9")]
    )
    numbers = make_df(spark, "n string", [("9",), ("10",), ("",)])
    report = load(
        {"t": strict_settings, "u": cast_settings},
        t=make_df(spark, CUSTOMER_VERSIONS_SCHEMA, DIRTY_ROWS),
        u=numbers,
    )
    assert report["t"].status == "ERROR" and "2 of 7 rows" in report["t"].exception
    assert collect_tuples(workspace.read(f"{workspace.silver}.t"), "name") == [("old",)]
    assert collect_tuples(workspace.read(f"{workspace.silver}.u"), "n") == [(10,)]


def test_expectations_are_evaluated_independently_and_fail_on_null(spark):
    df = make_df(spark, "n int", [(None,), (0,), (5,), (50,)])
    expectations = [Expectation("set", "n <> 0", "drop"), Expectation("low", "n < 9")]
    filtered_df, report = enforce_expectations(df, expectations)
    assert collect_tuples(filtered_df) == [(5,), (50,)]
    assert collect_tuples(report) == [
        ("low", "warn", 4, 2, 2),
        ("set", "drop", 4, 2, 2),
    ]
    with pytest.raises(QualityError):
        enforce_expectations(df, [Expectation("known", "n = n", "fail")])


def test_key_search_extends_candidates_just_below_threshold(spark):
    df = spark.range(100).selectExpr(
        "id",
        "least(id, 93) AS almost",
        "if(id < 95, id, NULL) AS enough",
        "id % 2 AS parity",
        "NULL::int AS void",
    )
    near_keys = find_near_keys(df.union(df), candidates=df.columns[1:])
    assert collect_tuples(near_keys) == [
        ("almost,parity", 2, 95, 100),
        ("enough", 1, 95, 100),
    ]


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_new_records_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(dedupe, "BROADCAST_KEYS", limit)
    batch = make_df(spark, "k int, v string", [(1, "a"), (2, "b"), (None, "c")])
    history = make_df(spark, "k int", [(2,), (2,), (None,), (3,)])
    assert collect_tuples(dedupe.filter_new_records(batch, history, ["k"])) == [
        (1, "a")
    ]


def test_merge_rewrites_only_changed_month_partitions(spark, workspace):
    table = f"{workspace.silver}.t"

    def merge(*rows):
        return merge_latest(
            make_df(spark, CUSTOMER_VERSIONS_SCHEMA, rows), table, ["customer_id"]
        )

    assert merge() == MergeCounts(0, 0)
    assert merge((1, "a", JAN), (2, "a", FEB), (None, "ignored", JAN)) == MergeCounts(
        2, 0
    )
    files_before = set(workspace.read(table).inputFiles())
    incoming_rows = (1, "b", MAR), (2, "z", JAN), (3, "a", MAR)
    assert merge(*incoming_rows) == MergeCounts(1, 1)
    assert merge(*incoming_rows) == MergeCounts(0, 0)
    assert merge((3, "b", MAR)) == MergeCounts(0, 1)
    merged_df = workspace.read(table)
    assert collect_tuples(merged_df, "customer_id", "name") == [
        (1, "b"),
        (2, "a"),
        (3, "b"),
    ]
    (unchanged_file,) = files_before & set(merged_df.inputFiles())
    assert "202402" in unchanged_file


def test_merge_accepts_new_and_missing_columns(spark, workspace):
    table = f"{workspace.silver}.t"
    merge_latest(
        make_df(spark, CUSTOMER_VERSIONS_SCHEMA, [(1, "a", JAN), (2, "a", FEB)]),
        table,
        ["customer_id"],
    )
    evolved_df = make_df(
        spark, "tier int, customer_id int, _ingest_ts timestamp_ntz", [(7, 3, FEB)]
    )
    merge_latest(evolved_df, table, ["customer_id"])
    merged_rows = collect_tuples(workspace.read(table), "customer_id", "name", "tier")
    assert merged_rows == [(1, "a", None), (2, "a", None), (3, None, 7)]


def test_change_feed_matches_null_keys_and_ignores_lineage_columns(spark):
    old_df = make_df(
        spark,
        CUSTOMER_VERSIONS_SCHEMA,
        [(None, "a", JAN), (1, None, JAN), (2, "gone", JAN)],
    )
    new_df = make_df(
        spark,
        CUSTOMER_VERSIONS_SCHEMA,
        [(None, None, FEB), (1, None, FEB), (3, "new", FEB)],
    )
    assert collect_tuples(compute_change_feed(old_df, new_df, ["customer_id"])) == [
        (None, None, "update_postimage"),
        (None, "a", "update_preimage"),
        (2, "gone", "delete"),
        (3, "new", "insert"),
    ]


def test_change_feed_consumer_applies_each_version_once(spark, workspace):
    table, feed, summary = (
        f"{workspace.silver}.{name}" for name in ("t", "feed", "summary")
    )
    versions = [
        [(1, "x", Decimal(5)), (2, "y", None)],
        [(1, "y", Decimal(7)), (2, "y", None)],
    ]
    for version, rows in enumerate(versions, start=1):
        tables.replace(
            make_df(spark, "id int, place string, pay decimal(9,0)", rows), table
        )
        for _ in range(2):
            feeds.record_changes(spark, table, ["id"], feed, version)

    def apply_changes(version):
        args = ["place"], "people", {"total": "pay"}
        return collect_tuples(
            feeds.update_summary(spark, feed, summary, version, *args)
        )

    assert apply_changes(1) == [("x", 1, 5), ("y", 1, 0)]
    assert apply_changes(2) == apply_changes(2) == apply_changes(1) == [("y", 2, 7)]


def test_load_history_lists_each_load_once(spark, workspace):
    audit_table = f"{workspace.gold}.loads"
    df = make_df(spark, CUSTOMER_VERSIONS_SCHEMA, DIRTY_ROWS).withColumnRenamed(
        "name", "_ingest_file_path"
    )
    for snapshot_df in (df.filter(F.month("_ingest_ts") == 1), df, df):
        audit.record_loads({"t": snapshot_df}, audit_table)
    assert collect_tuples(audit.read_load_history(spark, audit_table)) == [
        ("t", 0, JAN, 4, 6, 6, False),
        ("t", 1, FEB, 0, 1, 7, True),
    ]
