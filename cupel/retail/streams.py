"""Jobs that replay bronze tables as streams, with one year of loads per micro-batch.

The stream stops after each micro-batch and restarts from its checkpoint for the next.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.frames import cast_decimals_to_double, union_all
from cupel.functions.lineage import INGEST_TIME, ingest_date, payload_columns
from cupel.operators import sales
from cupel.operators.integrity import ACCEPTED, VERDICT, judge_sales_lines
from cupel.plans import gold
from cupel.plans.loader import quarantine_table_name
from cupel.retail import dataset
from cupel.streaming import dedupe
from cupel.streaming.gold import stream_monthly_sales
from cupel.streaming.replay import Replay
from cupel.streaming.silver import quarantine_stream, upsert_stream
from cupel.streaming.sinks import append_stream
from cupel.workspace import Workspace


def _yearly_filters() -> list[Column]:
    return dataset.build_period_filters(dataset.START_OF_2023, dataset.START_OF_2024)


def _create_replay(workspace: Workspace, data_dir: str, name: str) -> Replay:
    return Replay(dataset.read(workspace.spark, data_dir, name), workspace.path(name))


def _run_replays(
    replays: Iterable[Replay],
    batch_filters: Iterable[Column],
    start_query: Callable[[], StreamingQuery],
) -> None:
    for batch_filter in batch_filters:
        for replay in replays:
            replay.deliver(batch_filter)
        start_query().awaitTermination()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the web sales stream, regardless of how far apart duplicates arrive."""
    workspace = Workspace(spark)
    replay = _create_replay(workspace, data_dir, "fact_internet_sales")
    sales_df = replay.stream()
    deduped_df = dedupe.deduplicate_stream(sales_df.select(payload_columns(sales_df)))
    table = f"{workspace.silver}.web_sales_records"
    _run_replays(
        [replay],
        _yearly_filters(),
        lambda: append_stream(deduped_df, table, workspace.path("checkpoint")),
    )
    return workspace.read(table).select(deduped_df.columns)


def stream_dedupe_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emissions per reseller sales record when deduplicating with a 30-day watermark."""
    workspace = Workspace(spark)
    replay = _create_replay(workspace, data_dir, "fact_reseller_sales")
    deduped_df = dedupe.deduplicate_within_watermark(replay.stream(), "30 days")
    table = f"{workspace.silver}.trade_sales_records"
    _run_replays(
        [replay],
        _yearly_filters(),
        lambda: append_stream(deduped_df, table, workspace.path("checkpoint")),
    )
    by_payload = workspace.read(table).groupBy(payload_columns(deduped_df))
    return by_payload.agg(count("*").alias("times_emitted"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer updates, with the oldest year arriving last, and return the open accounts."""
    workspace = Workspace(spark)
    replay = _create_replay(workspace, data_dir, "dim_customer")
    updates_df = replay.stream()
    updates_df = updates_df.select(*payload_columns(updates_df), INGEST_TIME)
    table = f"{workspace.silver}.dim_customer"
    checkpoint = workspace.path("checkpoint")
    start_query = partial(
        upsert_stream, updates_df, table, ["customer_key"], checkpoint, "is_closed"
    )
    oldest_filter, *later_filters = _yearly_filters()
    _run_replays([replay], [*later_filters, oldest_filter], start_query)
    return workspace.read(table)


def stream_gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales table incrementally from the streams of both sales channels."""
    workspace = Workspace(spark)
    replays = {
        fact: _create_replay(workspace, data_dir, fact)
        for fact in sales.FACT_TABLES.values()
    }
    star_tables = dataset.read_all(spark, data_dir, ["dim_date", *sales.PRODUCT_TABLES])
    star_tables |= {fact: replay.stream() for fact, replay in replays.items()}
    checkpoint = workspace.path("checkpoint")
    start_query = partial(stream_monthly_sales, star_tables, workspace.gold, checkpoint)
    _run_replays(replays.values(), _yearly_filters(), start_query)
    return cast_decimals_to_double(gold.read_monthly_sales(spark, workspace.gold))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a stream's accepted and quarantined web sales by ingest date and verdict."""
    workspace = Workspace(spark)
    replay = _create_replay(workspace, data_dir, "fact_internet_sales")
    dates_df, products_df = dataset.read_all(
        spark, data_dir, ["dim_date", "dim_product"]
    ).values()
    accepted_table = f"{workspace.silver}.fact_internet_sales"
    quarantine_table = quarantine_table_name(accepted_table)

    def start_query() -> StreamingQuery:
        validate = partial(judge_sales_lines, dates=dates_df, products=products_df)
        checkpoint = workspace.path("checkpoint")
        return quarantine_stream(
            replay.stream(), validate, accepted_table, quarantine_table, checkpoint
        )

    _run_replays([replay], _yearly_filters(), start_query)
    output_dfs = workspace.read(accepted_table).withColumn(
        VERDICT, lit(ACCEPTED)
    ), workspace.read(quarantine_table)
    summary_df = (
        union_all(output_dfs)
        .groupBy(ingest_date().alias("ingest_date"), VERDICT)
        .agg(count("*").alias("row_count"), F.sum("sales_amount").alias("sales_amount"))
    )
    return cast_decimals_to_double(summary_df)
