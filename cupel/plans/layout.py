"""Compact and cluster a table's files without changing its rows.

Readers switch to the new files only after all of them are written.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, lit, pmod

from cupel.frames import cached, null_safe_join
from cupel.functions.columns import column
from cupel.operators.zorder import SLICE, assign_slices
from cupel.sources import tables

ROWS_PER_FILE = 5_000_000

_ROUND_ROBIN_INDEX = "_cupel_turn"
_SLOTS = "_cupel_slots"


def compact(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact each partition into a near-minimal set of files of at most ``rows_per_file`` rows.

    A partition that needs k files is salted into k shuffle keys, so a large partition is written
    by many tasks. Salts are assigned round-robin by row position in the source file, which
    distributes even identical rows and is deterministic across task retries. Bucketing is
    preserved, with separate files for each bucket.
    """
    table_df = tables.read(spark, table)
    spec = replace(tables.get_table_spec(spark, table), rows_per_file=rows_per_file)
    keys = [column(name) for name in spec.partition_by]
    indexed_df = table_df.withColumn(
        _ROUND_ROBIN_INDEX, F.hash("_metadata.file_path") + col("_metadata.row_index")
    )
    num_buckets = spec.buckets.count if spec.buckets else 1
    slot_counts_df = table_df.groupBy(*keys).agg(
        ceil(count("*") / num_buckets / rows_per_file).alias(_SLOTS)
    )
    with cached(slot_counts_df):
        total_slots = slot_counts_df.agg(F.sum(_SLOTS)).collect()[0][0] or 1
        if keys:
            indexed_df = null_safe_join(indexed_df, slot_counts_df, spec.partition_by)
        else:
            indexed_df = indexed_df.withColumn(_SLOTS, lit(total_slots))
        if spec.buckets:
            keys.append(pmod(F.hash(column(spec.buckets.column)), lit(num_buckets)))
        compacted_df = indexed_df.repartition(
            total_slots * num_buckets, *keys, pmod(_ROUND_ROBIN_INDEX, _SLOTS)
        ).drop(_ROUND_ROBIN_INDEX, _SLOTS)
        tables.replace(compacted_df, table, spec)


def cluster(
    spark: SparkSession, table: str, by: Sequence[str], slices: int = 64
) -> None:
    """Rewrite a table in Z-order so that a filter on any column in ``by`` skips most files.

    Each slice is written to its own directory, nested under any existing partitions. Its files
    cover a narrow range of every clustering column, which is recorded in the Parquet statistics.
    """
    spec = tables.get_table_spec(spark, table)
    partition_cols = [*(name for name in spec.partition_by if name != SLICE), SLICE]
    sliced_df = assign_slices(tables.read(spark, table), by, slices)
    clustered_df = tables.rebalance_for_write(
        sliced_df, partition_cols
    ).sortWithinPartitions(*map(column, [*partition_cols, *by]))
    tables.replace(
        clustered_df, table, replace(spec, partition_by=partition_cols, buckets=None)
    )


def file_counts(
    table_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the file count, row count and any ``aggregates`` per partition of a stored table."""
    return table_df.groupBy(*by).agg(
        count_distinct("_metadata.file_path").alias("files"),
        count("*").alias("row_count"),
        *aggregates,
    )
