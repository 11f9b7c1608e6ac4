"""Deduplicate records and select the latest version of each key.

Rows are selected with aggregations rather than window functions. Aggregations combine map-side, so
even a hot key or record that makes up a third of the table shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    first,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from cupel.frames import null_safe_join
from cupel.functions.columns import column, comparable_columns, is_orderable
from cupel.functions.lineage import (
    INGEST_COPIES,
    FILE_PATH,
    INGEST_TIME,
    RECORD_HASH,
    payload_columns,
)

# Maximum number of 64-bit key hashes to broadcast for a batch (under 100 MB).
BROADCAST_KEYS = 2_000_000


def deduplicate_records(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by record hash and ``within`` columns, keeping the row with the smallest file path.

    ``_ingest_copies`` holds the number of occurrences before deduplication.
    """
    keys = [*within, RECORD_HASH]
    value_cols = [column(name) for name in records.columns if name not in keys]
    path = col(FILE_PATH)
    first_copy = min_by(struct(*value_cols), struct(path.isNull(), path))
    return (
        records.groupBy(*keys)
        .agg(first_copy.alias("first_copy"), count("*").alias(INGEST_COPIES))
        .select("first_copy.*", *keys, INGEST_COPIES)
    )


def prefilter_history_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` keys that also appear in ``batch``.

    A typical batch is small enough to filter the history scan with a broadcast semi join, leaving
    few keys to sort in a later join. ``batch`` should be cached, and both sides must have the same
    key types.
    """
    history_keys = history.select(*keys)
    key_hash = xxhash64(*keys)
    if batch.count() > BROADCAST_KEYS:
        return history_keys
    batch_hashes = broadcast(batch.select(key_hash.alias("_cupel_digest")))
    return history_keys.join(
        batch_hashes, key_hash == col("_cupel_digest"), "left_semi"
    )


def filter_new_records(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``batch`` rows whose distinct keys are not in ``history``, compared null-safely."""
    return null_safe_join(
        batch, prefilter_history_keys(history, batch, keys), keys, "left_anti"
    )


def missing_copies(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Return the multiset difference ``rows`` minus ``held``, compared on the columns of ``held``."""
    missing = rows.select(held.columns).exceptAll(held)
    return missing.join(rows.dropDuplicates(held.columns), held.columns)


def distinct_rows(
    rows: DataFrame, names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the distinct values of the named columns, with ``aggregates`` computed per group."""
    cols = [column(name) for name in names]
    if not is_orderable(rows.select(cols).schema):
        group_key = struct(*comparable_columns(rows.schema, names)).alias(
            "_cupel_identity"
        )
        first_row = first(struct(*cols)).alias("_cupel_row")
        groups = rows.groupBy(group_key).agg(first_row, *aggregates)
        return groups.select("_cupel_row.*", *groups.columns[2:])
    return (
        rows.groupBy(cols).agg(*aggregates)
        if aggregates
        else rows.select(cols).distinct()
    )


def get_version_order_columns(
    rows: DataFrame, newest_by: Sequence[str] = (INGEST_TIME,)
) -> list[str]:
    """Return the columns that order a key's versions: ``newest_by`` where present, then the payload.

    Breaking ties on the full payload makes the result independent of row order and task retries.
    """
    recency_cols = [name for name in newest_by if name in rows.columns]
    return list(dict.fromkeys([*recency_cols, *payload_columns(rows)]))


def version_sort_key(rows: DataFrame, order_cols: Sequence[str]) -> Column:
    """Build a sort key that is greater for newer versions. Nulls sort first."""
    sort_exprs = comparable_columns(rows.schema, order_cols)
    return struct(*[expr.alias(f"rank_{i}") for i, expr in enumerate(sort_exprs)])


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the entire row that ranks highest by ``order_cols`` for each key.

    Columns in ``totals`` are instead summed over all rows with that key.
    """
    excluded_cols = {name.lower() for name in (*keys, *totals)}
    sort_cols = dict.fromkeys(
        [
            *(get_version_order_columns(rows) if order_cols is None else order_cols),
            *rows.columns,
        ]
    )
    value_cols = [name for name in sort_cols if name.lower() not in excluded_cols]
    row_struct = struct(*map(column, value_cols))
    if is_orderable(rows.schema):
        latest_row = F.max(row_struct)
    else:
        latest_row = max_by(row_struct, version_sort_key(rows, value_cols))
    return (
        rows.groupBy(*map(column, keys))
        .agg(
            latest_row.alias("_cupel_winner"),
            *[F.sum(name).alias(name) for name in totals],
        )
        .select("*", "_cupel_winner.*")
        .select(*map(column, rows.columns))
    )
