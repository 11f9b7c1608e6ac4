"""Upsert batches into a silver table by key. Merges are idempotent and order-independent.

The table is partitioned by the load month of each key's current version. Inserts go to recent
months and updates mostly replace recent rows, so a merge rewrites only those partitions and leaves
all other files untouched.

Merges are numbered, and each row records the merge that last changed its payload. Rows superseded
by a correction are kept in a history table so that downstream aggregates can be restated.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit, struct, when

from cupel.frames import cached, collect_metadata, drop_null_rows
from cupel.functions.columns import null_safe_isin, quoted
from cupel.functions.lineage import INGEST_TIME, payload_columns
from cupel.operators.dedupe import (
    get_latest_per_key,
    get_version_order_columns,
    version_sort_key,
)
from cupel.sources import tables
from cupel.sources.schemas import widen_schema
from cupel.sources.tables import TableSpec

log = logging.getLogger(__name__)

LOAD_MONTH = "_cupel_month"
CHANGED_IN = "_cupel_changed_in"
# History table column: the superseded row as a struct, alongside the columns of its replacement.
SUPERSEDED = "_cupel_displaced"

_LAST_MERGE = "cupel.last_merge"


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int


NO_CHANGE = MergeCounts(0, 0)


def merge_latest(batch_df: DataFrame, table: str, keys: Sequence[str]) -> MergeCounts:
    """Insert new keys, and update an existing row only if the batch has a newer version.

    Versions are ordered by ``_ingest_ts``, with the greater payload breaking ties. Rows with a null
    in the key are ignored, and new columns are added. The merged data is swapped in only after it
    is fully written.
    """
    spark, keys = batch_df.sparkSession, list(keys)
    target_df = tables.read_if_exists(spark, table)
    merge_number = last_merge(spark, table) + 1 if target_df else 1
    batch_df = batch_df.withColumn(CHANGED_IN, lit(merge_number))
    if target_df:
        merged_schema = widen_schema(target_df.schema, batch_df.schema)
        target_df = target_df.to(merged_schema)
        batch_df = batch_df.to(merged_schema).drop(LOAD_MONTH)
    source_df = get_latest_per_key(drop_null_rows(batch_df, keys), keys)
    source_df = source_df.withColumn(
        LOAD_MONTH, date_format(col(INGEST_TIME).cast("date"), "yyyyMM")
    )
    if target_df:
        # Caching gives Spark accurate size statistics, so it broadcasts a small batch's keys
        # instead of shuffling.
        with cached(source_df):
            counts = (
                _merge(source_df, target_df, table, keys, merge_number)
                if source_df.count()
                else NO_CHANGE
            )
    else:
        comment = f"The latest version of each {', '.join(keys)}"
        spec = TableSpec([LOAD_MONTH], comment, {_LAST_MERGE: str(merge_number)})
        tables.replace(tables.rebalance_for_write(source_df, [LOAD_MONTH]), table, spec)
        counts = MergeCounts(tables.count_rows(spark, table), 0)
    log.info("%s: inserted %d rows, updated %d", table, counts.inserted, counts.updated)
    return counts


def last_merge(spark: SparkSession, table: str) -> int:
    """Return the number of the last merge that changed the table, or 0 if no merge wrote it."""
    return int(tables.get_table_spec(spark, table).properties.get(_LAST_MERGE, 0))


def _read_matching_rows(
    target_df: DataFrame, source_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return target rows matching the source keys, using a key-only scan to prune partitions."""
    keys_df = source_df.select(keys)
    months_df = target_df.join(keys_df, keys, "left_semi").select(LOAD_MONTH).distinct()
    months = [month for (month,) in collect_metadata(months_df, "load months")]
    return target_df.filter(null_safe_isin(col(LOAD_MONTH), months)).join(
        keys_df, keys, "left_semi"
    )


def _merge(
    source_df: DataFrame,
    target_df: DataFrame,
    table: str,
    keys: list[str],
    merge_number: int,
) -> MergeCounts:
    """Upsert the source into the target. Keys are unique on both sides, so no join is skewed."""
    version_key, payload = (
        version_sort_key(source_df, names)
        for names in (get_version_order_columns(source_df), payload_columns(source_df))
    )
    row_struct = struct(
        struct("*").alias("row"), version_key.alias("rank"), payload.alias("payload")
    )
    existing = col(SUPERSEDED)
    unchanged_since = when(payload == existing["payload"], existing["row"][CHANGED_IN])
    matched_df = _read_matching_rows(target_df, source_df, keys).select(
        *keys, row_struct.alias(SUPERSEDED)
    )
    upserts_df = (
        source_df.join(matched_df, keys, "left")
        .filter(existing.isNull() | (version_key > existing["rank"]))
        .withColumns(
            {
                CHANGED_IN: coalesce(unchanged_since, CHANGED_IN),
                SUPERSEDED: existing["row"],
            }
        )
    )
    with cached(upserts_df):
        is_correction = existing.isNotNull() & (col(CHANGED_IN) == merge_number)
        change_columns = {
            "is_new": existing.isNull(),
            "corrects": is_correction,
            "left": existing[LOAD_MONTH],
        }
        changes = (
            upserts_df.withColumns(change_columns)
            .groupBy(*change_columns, LOAD_MONTH)
            .count()
            .collect()
        )
        if any(change.corrects for change in changes):
            spec = TableSpec(
                comment=f"Corrections of {table}, each with the row that it displaced"
            )
            tables.append(
                upserts_df.filter(is_correction), table + tables.DISPLACED_SUFFIX, spec
            )
        months = {change[LOAD_MONTH] for change in changes} | {
            c.left for c in changes if not c.is_new
        }
        if months:
            affected_df = target_df.filter(null_safe_isin(col(LOAD_MONTH), months))
            unchanged_df = affected_df.join(upserts_df.select(keys), keys, "left_anti")
            merged_df = tables.rebalance_for_write(
                unchanged_df.unionByName(upserts_df.drop(SUPERSEDED)), [LOAD_MONTH]
            )
            affected_partitions = {(month,) for month in months}
            tables.replace_partitions(
                merged_df, table, affected_partitions, {_LAST_MERGE: str(merge_number)}
            )
    inserted = sum(change["count"] for change in changes if change.is_new)
    return MergeCounts(inserted, sum(change["count"] for change in changes) - inserted)


def publish_active_rows_view(
    spark: SparkSession, table: str, view: str, deleted_col: str
) -> None:
    """Publish a view of a merged table without its soft-deleted rows (``deleted_col`` is true).

    The table must keep those rows as tombstones so that a late-arriving older version cannot
    reinsert a deleted key.
    """
    active_rows_clause = f"FROM {tables.quote_qualified_name(table)} WHERE {quoted(deleted_col)} IS NOT TRUE"
    query = f"SELECT * EXCEPT ({LOAD_MONTH}, {CHANGED_IN}) {active_rows_clause}"
    tables.replace_view(spark, view, query, f"The live rows of {table}")
