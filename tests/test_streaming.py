"""Streaming jobs across restarts, and across a crash just before progress is recorded."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from cupel.operators import sales
from cupel.plans import gold
from cupel.sources import tables
from cupel.streaming import dedupe, sinks
from cupel.streaming.gold import stream_monthly_sales
from cupel.streaming.replay import Replay
from cupel.streaming.silver import quarantine_stream, upsert_stream
from tests.support import make_df, get_physical_plan, make_star_schema, collect_tuples

DAY_ONE = datetime(2024, 1, 1)


@pytest.fixture
def crash_after(monkeypatch):
    """Run a stream whose first call of a table function succeeds and then raises."""

    def run(function, start):
        def crashing(*arguments, **options):
            function(*arguments, **options)
            raise OSError("a failure made up for the test")

        with monkeypatch.context() as patched:
            patched.setattr(tables, function.__name__, crashing)
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                start().awaitTermination()

    return run


def test_deduplication_remembers_a_replayed_micro_batch(spark, workspace, crash_after):
    arrivals = [(1, "a"), (1, "a"), (1, None), (2, "a"), (2, "b"), (2, None)]
    rows = make_df(spark, "wave int, v string", arrivals)
    replay = Replay(rows, workspace.path("in"))
    table = f"{workspace.silver}.t"
    records = dedupe.deduplicate_stream(replay.stream(), ["v"])
    start = partial(sinks.append_stream, records, table, workspace.path("checkpoint"))

    replay.deliver(col("wave") == 1)
    crash_after(tables.append_once, start)
    replay.deliver(col("wave") == 2)
    start().awaitTermination()
    assert collect_tuples(workspace.read(table), "wave", "v") == [
        (1, None),
        (1, "a"),
        (2, "b"),
    ]


def test_bounded_deduplication_forgets(spark, workspace):
    arrivals = [(1, n, DAY_ONE) for n in range(50)] + [(2, 0, DAY_ONE + timedelta(29))]
    arrivals += [(2, 99, DAY_ONE + timedelta(100))]
    rows = make_df(spark, "_ingest_wave int, n int, _ingest_ts timestamp_ntz", arrivals)
    replay = Replay(rows, workspace.path("in"))
    table = f"{workspace.silver}.t"
    records = dedupe.deduplicate_within_watermark(replay.stream(), "30 days")
    remembered = []
    for wave in (1, 2):
        replay.deliver(col("_ingest_wave") == wave)
        query = sinks.append_stream(records, table, workspace.path("checkpoint"))
        query.awaitTermination()
        remembered.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert remembered == [50, 1]
    assert workspace.read(table).count() == 51


def test_a_late_version_does_not_reopen_a_closed_account(spark, workspace, crash_after):
    versions = [(1, 1, True, 5), (1, 2, False, 1), (2, 1, False, 3)]
    versions += [(2, 3, None, 1), (3, 1, False, 9), (3, 2, True, 2)]
    rows = make_df(
        spark,
        "wave int, id int, closed boolean, _ingest_ts timestamp_ntz",
        [(*values, DAY_ONE + timedelta(day)) for *values, day in versions],
    )
    replay = Replay(rows, workspace.path("in"))
    table = f"{workspace.silver}.t"
    checkpoint = workspace.path("checkpoint")
    start = partial(upsert_stream, replay.stream(), table, ["id"], checkpoint, "closed")
    for wave, open_accounts in enumerate([[2], [2, 3], [1, 3]], start=1):
        replay.deliver(col("wave") == wave)
        if wave == 2:
            crash_after(tables.replace_partitions, start)
        start().awaitTermination()
        assert [
            key for (key,) in collect_tuples(workspace.read(table), "id")
        ] == open_accounts


def test_a_crash_between_the_two_tables_doubles_neither(spark, workspace, crash_after):
    replay = Replay(spark.range(4), workspace.path("in"))
    good = f"{workspace.silver}.good"
    bad = f"{workspace.silver}.bad"

    def judge(rows):
        assert "AdaptiveSparkPlan" in get_physical_plan(rows.distinct())
        return rows.withColumn("verdict", expr("if(id < 3, 'accepted', 'large')"))

    checkpoint = workspace.path("checkpoint")
    start = partial(quarantine_stream, replay.stream(), judge, good, bad, checkpoint)
    replay.deliver(lit(True))
    crash_after(tables.append_once, start)
    start().awaitTermination()
    assert collect_tuples(workspace.read(good), "id") == [(0,), (1,), (2,)]
    assert collect_tuples(workspace.read(bad), "id", "verdict") == [(3, "large")]


def test_streamed_gold_equals_the_batch_build_despite_crashes(
    spark, workspace, crash_after
):
    orders = [(1, 1, "A"), (None, 1, "B"), (32, 1, "C")]
    orders += [(1, 2, "A"), (1, 2, "D"), (None, 2, "B"), (1, 2, None)]
    lines = [(1, day, wave, order, 1, Decimal(3), None) for day, wave, order in orders]
    star = make_star_schema(spark, lines)
    replays = {
        fact: Replay(star[fact], workspace.path(fact))
        for fact in sales.FACT_TABLES.values()
    }
    streamed = star | {fact: replay.stream() for fact, replay in replays.items()}
    start = partial(
        stream_monthly_sales, streamed, workspace.gold, workspace.path("checkpoint")
    )

    replays["fact_internet_sales"].deliver(col("customer_key") == 1)
    crash_after(tables.replace, start)
    start().awaitTermination()
    replays["fact_internet_sales"].deliver(col("customer_key") == 2)
    crash_after(tables.append_once, start)
    crash_after(tables.replace_partitions, start)
    start().awaitTermination()
    expected = collect_tuples(
        sales.aggregate_monthly_sales(sales.build_sales_lines(star))
    )
    assert collect_tuples(gold.read_monthly_sales(spark, workspace.gold)) == expected
