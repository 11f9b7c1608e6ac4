"""Incrementally update silver tables from streams of bronze rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cupel.frames import cached
from cupel.operators.integrity import ACCEPTED, VERDICT
from cupel.plans.upsert import merge_latest, publish_active_rows_view
from cupel.sources import tables
from cupel.streaming import sinks


def upsert_stream(
    versions: DataFrame,
    table: str,
    keys: Sequence[str],
    checkpoint: str,
    deleted: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a table that holds the latest version per key.

    A version only ever replaces an older one, so late data and replays need no special handling.
    If the boolean column ``deleted`` marks deletions, they are stored as tombstones in a ledger,
    and ``table`` is a view of its active rows.
    """
    target_table = table + tables.LEDGER_SUFFIX if deleted else table

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_latest(batch_df, target_table, keys)
        if deleted:
            publish_active_rows_view(
                batch_df.sparkSession, target_table, table, deleted
            )

    return sinks.start(versions, write_batch, checkpoint, interval)


def quarantine_stream(
    stream: DataFrame,
    judge: Callable[[DataFrame], DataFrame],
    accepted_table: str,
    quarantine_table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid rows to ``accepted_table`` and quarantine the rest with their verdict.

    ``judge`` validates a micro-batch and adds a ``verdict`` column. It runs as a batch query, so
    its joins use adaptive query execution. Each table receives a micro-batch exactly once, even
    after a crash between the two writes.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col(VERDICT).eqNullSafe(ACCEPTED)
        with cached(judge(batch_df)) as validated_df:
            sinks.append_micro_batch(
                validated_df.filter(is_accepted).drop(VERDICT), batch_id, accepted_table
            )
            sinks.append_micro_batch(
                validated_df.filter(~is_accepted), batch_id, quarantine_table
            )

    return sinks.start(stream, write_batch, checkpoint, interval)
