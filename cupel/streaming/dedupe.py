"""Streaming deduplication. The state store holds a 20-byte hash instead of each full record."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unhex

from cupel.functions.lineage import INGEST_TIME, record_hash

_RECORD_HASH = "_cupel_identity"
_EVENT_TIME = "_cupel_event_time"


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``columns``, which default to the payload. State is never evicted."""
    return (
        _hash_and_prededuplicate(stream, columns)
        .dropDuplicates([_RECORD_HASH])
        .drop(_RECORD_HASH)
    )


def deduplicate_within_watermark(
    stream: DataFrame, watermark_delay: str, event_time: str = INGEST_TIME
) -> DataFrame:
    """Drop duplicates that occur within ``watermark_delay`` of event time, such as '30 days'.

    Older state is evicted, so it does not grow with the stream's age. Rows must arrive in
    event-time order to within ``watermark_delay``: Spark drops anything later than that.
    """
    timestamped_df = _hash_and_prededuplicate(stream, None).withColumn(
        _EVENT_TIME, col(event_time).cast("timestamp")
    )
    watermarked_df = timestamped_df.withWatermark(_EVENT_TIME, watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark([_RECORD_HASH]).drop(
        _RECORD_HASH, _EVENT_TIME
    )


def _hash_and_prededuplicate(
    stream: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    """Add a record hash and deduplicate each Arrow batch on it before the shuffle.

    Streaming deduplication has no map-side step of its own, so every duplicate of a hot key would
    otherwise be shuffled to a single task.
    """
    hash_column = _RECORD_HASH

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch[hash_column]
            yield batch.take(pc.index_in(pc.unique(hashes), value_set=hashes))

    hashed_df = stream.withColumn(hash_column, unhex(record_hash(stream, columns)))
    return hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
