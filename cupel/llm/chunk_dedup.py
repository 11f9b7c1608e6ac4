"""Passage-level corpus deduplication using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over each text, and a chunk ends after a word
that contains a local minimum. Boundaries depend only on the surrounding characters, so an insertion
affects only nearby boundaries. Chunks are matched by a 128-bit digest, so only digests and offsets
are shuffled to find duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from cupel.frames import materialize
from cupel.llm import spans
from cupel.llm.characters import code_points, splitmix64
from cupel.llm.workers import explode_texts, join_findings, text_or_empty

GEAR = splitmix64(np.arange(1 << 16)).astype(np.uint32)
_CHUNK_COLUMNS = "high bigint, low bigint, start int, size int, again boolean"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking. All sizes are in characters.

    Hash minima are more than ``horizon`` apart, and twice that on average. Text with no boundary is
    split every ``max_chunk`` characters. A run of duplicate chunks is removed only if it is at
    least ``min_span`` long, which preserves common phrases. If ``within_documents`` is set,
    duplicates are also removed within the first document that contains the passage.
    """

    horizon: int = 24
    max_chunk: int = 256
    min_span: int = 64
    within_documents: bool = False

    def __post_init__(self):
        if not 0 < self.horizon < self.max_chunk:
            raise ValueError("horizon must be positive and below max_chunk")


def gear_hashes(codepoints: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``hash = 2 * hash + GEAR[character]`` at every position.

    The recurrence is vectorized as five doubling steps.
    """
    hashes = GEAR[codepoints.astype(np.uint16)]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << np.uint32(shift)
    return hashes


def find_chunk_boundaries(
    codepoints: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Return the end offset of each chunk. The last offset is the length of the text."""
    hashes = gear_hashes(codepoints)
    horizon = chunking.horizon
    rolling_min, width = hashes, 1
    while width < horizon:
        step = min(width, horizon - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    neighbour_min = np.minimum(rolling_min[: -horizon - 1], rolling_min[horizon + 1 :])
    cuts = _enforce_min_spacing(
        np.flatnonzero(hashes[horizon:-horizon] <= neighbour_min) + horizon + 1, horizon
    )
    boundaries = np.concatenate(
        ([0], _snap_to_word_boundaries(codepoints, cuts, horizon), [len(codepoints)])
    )
    forced_cuts = [
        np.arange(boundaries[i], boundaries[i + 1], chunking.max_chunk)[1:]
        for i in np.flatnonzero(boundaries[1:] - boundaries[:-1] > chunking.max_chunk)
    ]
    return np.sort(np.concatenate([boundaries[boundaries > 0], *forced_cuts]))


def _enforce_min_spacing(cuts: np.ndarray, horizon: int) -> np.ndarray:
    """Drop cut points within ``horizon`` of the previously retained one.

    Hash minima tie in periodic text. Skipping the close ones yields chunks of whole periods.
    """
    if (cuts[1:] - cuts[:-1] > horizon).all():
        return cuts
    spaced_cuts = [0]
    for cut in cuts.tolist():
        if cut - spaced_cuts[-1] > horizon:
            spaced_cuts.append(cut)
    return np.array(spaced_cuts[1:])


def _snap_to_word_boundaries(
    codepoints: np.ndarray, cuts: np.ndarray, horizon: int
) -> np.ndarray:
    """Move each cut to the next word start within ``horizon`` so removals don't split words."""
    word_starts = np.append(
        np.flatnonzero(codepoints <= ord(" ")) + 1, len(codepoints) + horizon
    )
    next_starts = word_starts[np.searchsorted(word_starts, cuts)]
    return np.where(next_starts - cuts < horizon, next_starts, cuts)


def _chunk_texts(texts: Sequence[str], chunking: ChunkingConfig) -> list[np.ndarray]:
    counts = []
    digests = []
    starts = []
    ends = []
    is_repeat = []
    for text in texts:
        codepoints = code_points(text)
        boundaries = [0, *find_chunk_boundaries(codepoints, chunking).tolist()]
        view = memoryview(codepoints)
        doc_digests = [
            xxh3_128_digest(view[chunk])
            for chunk in map(slice, boundaries, boundaries[1:])
        ]
        first_seen = {}
        is_repeat += [
            first_seen.setdefault(digest, i) != i
            for i, digest in enumerate(doc_digests)
        ]
        counts.append(len(doc_digests))
        digests += doc_digests
        starts += boundaries[:-1]
        ends += boundaries[1:]
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    starts = np.array(starts, np.int32)
    ends = np.array(ends, np.int32)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    return [doc_indices, high, low, starts, ends - starts, np.array(is_repeat, bool)]


def find_duplicate_spans(
    docs: DataFrame,
    chunking: ChunkingConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each run of duplicate chunks (id, version, start, end) with an ``is_first`` flag.

    A chunk's first occurrence is in the document with the smallest id, which can be aggregated
    map-side. Only duplicate chunks are joined back, and adaptive query execution splits the skewed
    partitions of very common chunks.
    """
    chunking = chunking or ChunkingConfig()
    chunks = explode_texts(
        docs, id_col, text_col, partial(_chunk_texts, chunking=chunking), _CHUNK_COLUMNS
    )
    repeats_in_doc = col("again") & lit(chunking.within_documents)
    duplicate_chunks = materialize(
        chunks.groupBy("high", "low")
        .agg(
            F.min("id").alias("owner"),
            F.max("id").alias("last"),
            F.max(repeats_in_doc).alias("inside"),
        )
        .filter("owner != last OR inside")
        .select("high", "low", "owner")
    )
    span_window = Window.partitionBy("id", "version", "is_first").orderBy(
        "start", "end"
    )
    prev_end = F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        chunks.join(duplicate_chunks, ["high", "low"])
        .filter(col("id").isNotNull())
        .withColumn("is_first", (col("id") == col("owner")) & ~repeats_in_doc)
        .selectExpr("id", "version", "is_first", "start", "start + size AS end")
        .withColumn(
            "opens", when(col("start") > coalesce(prev_end, lit(-1)), col("start"))
        )
        .withColumn("start", F.max("opens").over(span_window))
        .groupBy("id", "version", "is_first", "start")
        .agg(F.max("end").alias("end"))
        .filter(col("end") - col("start") >= chunking.min_span)
    )


def remove_duplicate_spans(
    docs: DataFrame,
    chunking: ChunkingConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed_spans`` (start, end), the ``deduplicated`` text and ``repeated_chars``.

    A passage is kept in the document with the smallest id, where it still counts as repeated. Only
    whole chunks are removed from other documents, so a few words may remain at either end. Null
    text produces an empty string. Rows that share an id count as one document: they are not
    deduplicated against each other, and each gets the spans for its own text. Rows with a null id
    are left unchanged.
    """
    duplicate_span = when(~col("is_first"), struct("start", "end"))
    spans_by_doc = (
        find_duplicate_spans(docs, chunking, id_col=id_col, text_col=text_col)
        .groupBy("id", "version")
        .agg(
            sort_array(collect_list(duplicate_span)).alias("removed"),
            F.sum(col("end") - col("start")).alias("repeated"),
        )
    )
    joined_df, findings_col = join_findings(docs, spans_by_doc, id_col, text_col)
    removed_spans = coalesce(col(findings_col)["removed"], array())
    output_cols = {
        "removed_spans": removed_spans,
        "deduplicated": _remove_spans(text_or_empty(text_col), removed_spans),
        "repeated_chars": coalesce(col(findings_col)["repeated"], lit(0)),
    }
    return joined_df.withColumns(output_cols).drop(findings_col)


def _remove_spans(text: Column, removed_spans: Column) -> Column:
    deletions = transform(
        removed_spans, lambda span: span.withField("replacement", lit(""))
    )
    return spans.bind(spans.sort_spans(deletions), partial(spans.replace, text))
