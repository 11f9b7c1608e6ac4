"""Change data capture: publish and consume the row-level changes for each table version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cupel.frames import cached, collect_metadata, union_all
from cupel.functions.columns import utc_time
from cupel.functions.lineage import FILE_PATH, INGEST_TIME, RECORD_HASH
from cupel.operators.changes import (
    CHANGE_TYPE,
    apply_changes_to_aggregates,
    is_removal,
    compute_change_feed,
)
from cupel.operators.dedupe import get_latest_per_key, missing_copies
from cupel.sources import tables
from cupel.sources.tables import GENERATION_PROPERTY, TableSpec

VERSION = "_commit_version"
APPLIED_VERSION = "cupel.applied_version"

_GENERATION = "_cupel_generation"
_IS_CURRENT = "_cupel_stands"


def record_changes(
    spark: SparkSession, table: str, keys: Sequence[str], feed_table: str, version: int
) -> None:
    """Append the diff between a table and its previous version to ``feed_table`` as ``version``.

    Call this after each table replacement. Recording the same version again is a no-op.
    """
    changes_df = compute_change_feed(
        tables.read_previous(spark, table), tables.read(spark, table), keys
    )
    tables.append_once(
        changes_df, feed_table, VERSION, version, f"Row-level changes of {table}"
    )


def feed_table_name(table: str) -> str:
    """Return the name of the change feed that the ingest and pipeline maintain for a table."""
    return table + tables.FEED_SUFFIX


def capture_keyed_table_changes(
    spark: SparkSession, table: str, keys: Sequence[str]
) -> int | None:
    """Diff a table against its replayed change feed and append the changes to the feed.

    Return the new feed version, or None if nothing changed. Comparing against the feed instead of
    the previous table version also recovers changes missed by an interrupted run.
    """
    feed_df = tables.read_if_exists(spark, feed_table_name(table))
    changes_df = compute_change_feed(
        feed_df and replay_changes(feed_df, keys), tables.read(spark, table), keys
    )
    with cached(changes_df):
        return _append_feed_version(changes_df, table) if changes_df.count() else None


def capture_raw_table_changes(spark: SparkSession, table: str) -> int | None:
    """Append a bronze table's uncaptured rows to its change feed as inserts.

    Rows removed by an overwrite become deletes. Row counts per load time are reconciled against
    the feed, so only loads with uncaptured changes are read in full. Return the new feed version,
    or None if nothing changed.
    """
    table_df = tables.read(spark, table)
    generation = tables.get_table_spec(spark, table).properties.get(
        GENERATION_PROPERTY, "0"
    )
    table_df = table_df.withColumns(
        {_GENERATION: lit(generation), CHANGE_TYPE: lit("insert")}
    )
    feed_df = tables.read_if_exists(spark, feed_table_name(table)) or table_df.limit(0)
    load_keys = [_GENERATION, INGEST_TIME]
    feed_delta = when(is_removal(), 1).otherwise(-1)
    deltas_df = table_df.select(*load_keys, lit(1).alias("owed")).union(
        feed_df.select(*load_keys, feed_delta)
    )
    count_diffs_df = deltas_df.groupBy(load_keys).agg(F.sum("owed").alias("owed"))
    pending_loads = collect_metadata(
        count_diffs_df.filter("owed != 0"), "unrecorded loads"
    )
    if not pending_loads:
        return None
    load_times = [
        utc_time(row[INGEST_TIME])
        for row in pending_loads
        if row[_GENERATION] == generation
    ]
    old_generations = {row[_GENERATION] for row in pending_loads} - {generation}
    is_pending = (col(_GENERATION) == generation) & col(INGEST_TIME).isin(load_times)
    captured_df = feed_df.filter(is_pending).select(INGEST_TIME, FILE_PATH, RECORD_HASH)
    inserts_df = table_df.filter(is_pending)
    if not captured_df.isEmpty():
        inserts_df = missing_copies(inserts_df, captured_df)
    deletes_df = feed_df.filter(col(_GENERATION).isin(old_generations)).withColumn(
        CHANGE_TYPE, lit("delete")
    )
    return _append_feed_version(
        union_all([inserts_df, deletes_df.to(table_df.schema.toNullable())]), table
    )


def _append_feed_version(changes_df: DataFrame, table: str) -> int:
    spark = changes_df.sparkSession
    feed_table = feed_table_name(table)
    partitions = (
        tables.partitions(spark, feed_table) if tables.exists(spark, feed_table) else []
    )
    version = max((int(value) for (value,) in partitions), default=-1) + 1
    tables.append_once(
        changes_df, feed_table, VERSION, version, f"Row-level changes of {table}"
    )
    return version


def read_changes(
    spark: SparkSession, feed_table: str, first: int, last: int | None = None
) -> DataFrame:
    """Read versions ``first`` through ``last`` (default: latest), using partition pruning."""
    changes_df = tables.read(spark, feed_table).filter(col(VERSION) >= first)
    return changes_df if last is None else changes_df.filter(col(VERSION) <= last)


def replay_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reconstruct a keyed table's snapshot by applying all changes in ``changes_df``."""
    latest_df = get_latest_per_key(
        changes_df.withColumn(_IS_CURRENT, ~is_removal()), keys, [VERSION, _IS_CURRENT]
    )
    return latest_df.filter(_IS_CURRENT).drop(
        _IS_CURRENT, CHANGE_TYPE, VERSION, _GENERATION
    )


def update_summary(
    spark: SparkSession,
    feed_table: str,
    summary_table: str,
    version: int,
    by: Sequence[str],
    count_as: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Apply changes up to ``version`` to a summary table of counts and sums, and return its rows.

    The last applied version is stored as a table property and committed together with the rows,
    so neither a crash nor a replay can apply a change twice.
    """
    current_df = tables.read_if_exists(spark, summary_table)
    applied_version = (
        int(tables.get_table_spec(spark, summary_table).properties[APPLIED_VERSION])
        if current_df
        else -1
    )
    if version > applied_version:
        changes_df = read_changes(spark, feed_table, applied_version + 1, version)
        spec = TableSpec(
            comment=f"Kept from {feed_table}",
            properties={APPLIED_VERSION: str(version)},
        )
        tables.replace(
            apply_changes_to_aggregates(current_df, changes_df, by, count_as, sums),
            summary_table,
            spec,
        )
    return tables.read(spark, summary_table)
