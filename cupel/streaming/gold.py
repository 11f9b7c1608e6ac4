"""Incrementally update the monthly sales table from streams of sales lines.

Sums are additive, but an order whose lines span micro-batches must be counted only once, so a
ledger alongside the gold table tracks the orders already counted in each group. Each micro-batch
runs as a batch query which, unlike a stateful stream, aggregates before the shuffle and lets
adaptive query execution split partitions skewed by best-selling products. Earlier lines are never
reread.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from cupel.frames import cached, union_all, drop_null_rows
from cupel.operators import sales
from cupel.operators.dedupe import filter_new_records
from cupel.plans import gold
from cupel.sources import tables
from cupel.streaming import sinks

APPLIED_BATCH_PROPERTY = "cupel.applied_batch"

_SUM_COLUMNS = ("revenue", "units", "gross_margin")
_ORDER_GRAIN = (*sales.GRAIN, "sales_order_number")


def stream_monthly_sales(
    star: sales.Star, gold_schema: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Update the gold table per micro-batch from a star schema with two streaming fact tables.

    Late data is never dropped. The last applied micro-batch is recorded in the same swap as the
    aggregates, so a replay is detected and skipped. A new checkpoint rebuilds the table.
    """
    table = f"{gold_schema}.{gold.MONTHLY_SALES}"
    lines_df = sales.union_channels(star)
    tables.create_schema(lines_df.sparkSession, gold_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        label = sinks.batch_label(batch_df, batch_id)
        if (
            batch_id == 0
            or tables.get_table_spec(spark, table).properties.get(
                APPLIED_BATCH_PROPERTY
            )
            != label
        ):
            enriched_df = sales.enrich_lines(batch_df, star)
            with cached(
                enriched_df.groupBy(*_ORDER_GRAIN).agg(*sales.additive_aggregates())
            ) as orders_df:
                _apply_micro_batch(orders_df, batch_id, table)

    return sinks.start(lines_df, write_batch, checkpoint, interval)


def _apply_micro_batch(orders_df: DataFrame, batch_id: int, table: str) -> None:
    """Merge a micro-batch's order aggregates into the affected partitions."""
    partitions = gold.collect_partitions(orders_df)
    partition_filter = gold.in_partitions(partitions)
    new_orders_df = _record_new_orders(
        orders_df, partition_filter, batch_id, table + tables.LEDGER_SUFFIX
    )
    input_dfs = [orders_df, new_orders_df.withColumn("orders", lit(1))]
    if batch_id > 0:
        input_dfs.append(
            tables.read(orders_df.sparkSession, table).filter(partition_filter)
        )

    sums = [
        F.sum(name).cast(orders_df.schema[name].dataType).alias(name)
        for name in _SUM_COLUMNS
    ]
    totals_df = (
        union_all(input_dfs)
        .groupBy(*sales.GRAIN)
        .agg(*sums, coalesce(F.sum("orders"), lit(0)).alias("orders"))
        .transform(sales.with_order_value)
        .transform(gold.one_file_per_month)
    )
    properties = {APPLIED_BATCH_PROPERTY: sinks.batch_label(orders_df, batch_id)}
    if batch_id > 0:
        tables.replace_partitions(totals_df, table, partitions, properties)
    else:
        tables.replace(
            totals_df, table, replace(gold.MONTHLY_SALES_SPEC, properties=properties)
        )


def _record_new_orders(
    orders_df: DataFrame, partition_filter: Column, batch_id: int, ledger_table: str
) -> DataFrame:
    """Idempotently record and return the orders that this stream has not counted yet.

    The ledger is partitioned by month, so only the affected months' files are scanned.
    """
    spark = orders_df.sparkSession
    batch_column = col(sinks.MICRO_BATCH)
    new_orders_df = drop_null_rows(
        orders_df.select(*_ORDER_GRAIN), ["sales_order_number"]
    )
    if batch_id > 0:
        stream_filter = batch_column.startswith(sinks.stream_id(orders_df))
        counted_df = tables.read(spark, ledger_table).filter(
            stream_filter & partition_filter
        )
        new_orders_df = filter_new_records(new_orders_df, counted_df, _ORDER_GRAIN)
    rebalanced_df = tables.rebalance_for_write(new_orders_df, ["yyyymm"])
    sinks.append_micro_batch(rebalanced_df, batch_id, ledger_table, split_by="yyyymm")
    return tables.read(spark, ledger_table).filter(
        batch_column == sinks.batch_label(orders_df, batch_id)
    )
