"""Start streaming queries and append their micro-batches to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.session import apply_defaults
from cupel.sources import tables

MICRO_BATCH = "_cupel_batch"


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Without an ``interval``, process the backlog and stop."""
    apply_defaults(stream.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)


def stream_id(batch_df: DataFrame) -> str:
    """Return the ID of the streaming query on this thread. The ID is tied to its checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch label that is stable across restarts.

    It includes the query ID because batch IDs restart from zero with a new checkpoint.
    """
    return f"{stream_id(batch_df)}-{batch_id}"


def append_micro_batch(
    batch_df: DataFrame, batch_id: int, table: str, split_by: str | None = None
) -> bool:
    """Append a micro-batch as its own partition. Return False if it was already written."""
    label = batch_label(batch_df, batch_id)
    return tables.append_once(batch_df, table, MICRO_BATCH, label, split_by=split_by)


def append_stream(
    stream: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table without losing or duplicating rows on restart."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_micro_batch(batch_df, batch_id, table):
            # A replayed micro-batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()

    return start(stream, write_batch, checkpoint, interval)
