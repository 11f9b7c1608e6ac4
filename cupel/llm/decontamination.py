"""Benchmark contamination detection that is robust to changed numbers, names and units.

The corpus and benchmark are split into token windows (n-grams), both verbatim and templated, and
joined on the window hash. A Bloom filter of benchmark hashes prunes most of the corpus before the
join. Windows that match at the same offset form an alignment, which counts only if its template
slots are filled consistently: each name in the item must map to a single name in the document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from cupel.frames import materialize
from cupel.llm import bloom
from cupel.llm.templates import NAME, WORD, tokenize, window_hashes
from cupel.llm.workers import explode_texts, join_findings

_PAIR_KEYS = ("id", "version", "item_id", "item_version")
_WINDOW_COLUMNS = (
    "hash bigint, templated boolean, position int, length int, "
    "fillers array<bigint>, kinds array<tinyint>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for contamination matching. Lengths are in tokens.

    Items shorter than ``window`` are matched in full. Items shorter than ``shortest_item`` are too
    short to indicate contamination and are ignored.

    A document is contaminated if one alignment covers at least ``min_aligned`` of an item's tokens,
    or if all alignments together cover the fraction ``min_coverage``. An alignment may have up to
    ``max_conflicts`` inconsistent values per slot. If the benchmark is too large for
    ``max_filter_bytes``, the only effect is that more windows reach the join.
    """

    window: int = 6
    shortest_item: int = 4
    min_aligned: int = 13
    min_coverage: float = 0.7
    max_conflicts: float = 0.15
    max_filter_bytes: int = 64 << 20

    def __post_init__(self):
        if not 0 < self.shortest_item <= self.window:
            raise ValueError("shortest_item must be positive and at most window")


def _extract_windows(
    texts: Sequence[str], widths: Sequence[int], wanted: bloom.BloomFilter | None = None
) -> list[np.ndarray | pa.Array]:
    """Extract hashed token windows in both verbatim and templated form.

    For corpus text, keep the windows that pass the ``wanted`` Bloom filter. For benchmark items (no
    filter), use the last of ``widths``, or the item's length if shorter. Templated windows that are
    mostly slots are dropped as too generic.
    """
    tokens = tokenize(texts)
    lengths = np.bincount(tokens.owners, minlength=len(texts))
    doc_offsets = np.cumsum(lengths) - lengths
    batches = []
    for templated, symbols in ((False, tokens.values), (True, tokens.template())):
        for width in widths:
            hashes = window_hashes(symbols, width)
            if wanted:
                starts = np.flatnonzero(wanted.contains(hashes))
            else:
                matches_width = np.minimum(lengths, widths[-1]) == width
                starts = np.flatnonzero(matches_width[tokens.owners[: len(hashes)]])
            starts = starts[tokens.owners[starts] == tokens.owners[starts + width - 1]]
            if templated:
                word_counts = (
                    tokens.kinds[starts[:, None] + np.arange(width)] == WORD
                ).sum(axis=1)
                starts = starts[3 * word_counts >= width]
            doc_indices, token_indices = (
                tokens.owners[starts],
                (starts[:, None] + np.arange(width)).ravel(),
            )
            scalars = (
                hashes[starts].view(np.int64),
                np.full(len(starts), templated),
                starts - doc_offsets[doc_indices],
            )
            lists = (
                pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1) * width, values[token_indices]
                )
                for values in (tokens.values.view(np.int64), tokens.kinds)
            )
            batches.append(
                [*map(pa.array, (doc_indices, *scalars, lengths[doc_indices])), *lists]
            )
    return [pa.concat_arrays(arrays) for arrays in zip(*batches, strict=True)]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document (id, version) and leaked item from ``benchmark`` (item_id, text).

    ``coverage`` is the fraction of the item's tokens that matched. ``reparameterised`` is true if
    any slot value differs from the original. Case, punctuation and whitespace are ignored, null and
    empty texts never match, and duplicate rows on either side are counted once.
    """
    config = config or MatchConfig()
    extract_item_windows = partial(
        _extract_windows, widths=range(config.shortest_item, config.window + 1)
    )
    item_windows = explode_texts(
        benchmark, "item_id", "text", extract_item_windows, _WINDOW_COLUMNS
    )
    item_windows = materialize(item_windows.distinct())
    num_windows, item_widths = item_windows.agg(
        count("*"), collect_set(size("kinds"))
    ).first()
    widths = sorted({*item_widths, config.window})
    filter_bytes = min(bloom.bytes_needed(num_windows, 1e-6), config.max_filter_bytes)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.build(item_windows, num_windows, filter_bytes)
    )
    candidates = explode_texts(
        docs,
        id_col,
        text_col,
        lambda texts: _extract_windows(texts, widths, bloom_filter.value),
        _WINDOW_COLUMNS,
    )
    num_matched = size(array_distinct(flatten(collect_set(sort_array("tokens.place")))))
    has_substitution = exists(
        "tokens", lambda token: token["original"] != token["filler"]
    )
    return (
        _align_matches(candidates, item_windows)
        .filter(_is_consistent(col("tokens"), config.max_conflicts))
        .groupBy(*_PAIR_KEYS, "length")
        .agg(
            (num_matched / col("length")).alias("coverage"),
            F.max(size("tokens")).alias("aligned"),
            bool_or(has_substitution).alias("reparameterised"),
        )
        .filter(f"coverage >= {config.min_coverage} OR aligned >= {config.min_aligned}")
        .select("id", "version", "item_id", "coverage", "reparameterised")
    )


def _align_matches(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect matched ``tokens`` per document, item and offset, bounded by the item's length."""
    renamed_windows = item_windows.withColumnsRenamed(
        {name: f"item_{name}" for name in ("id", "version", "position")}
        | {"fillers": "originals"}
    )
    token = struct(
        expr("item_position + step AS place"),
        "kind",
        expr("originals[step] AS original"),
        expr("fillers[step] AS filler"),
    )
    return (
        candidates.drop("length", "kinds")
        .join(renamed_windows, ["hash", "templated"])
        .select("*", posexplode("kinds").alias("step", "kind"))
        .groupBy(*_PAIR_KEYS, "length", "templated", expr("position - item_position"))
        .agg(collect_set(token).alias("tokens"))
    )


def _is_consistent(tokens: Column, max_conflicts: float) -> Column:
    """Check that slot substitutions are consistent, within the ``max_conflicts`` tolerance.

    Equal slot values in the item must map to equal values in the document, and distinct names must
    map to distinct values.
    """

    def count_conflicts(slots: Column, key_field: str) -> Column:
        pairs = arrays_zip(slots["original"], slots["filler"])
        return size(array_distinct(pairs)) - size(array_distinct(slots[key_field]))

    slots = F.filter(tokens, lambda token: token["kind"] != WORD)
    names = F.filter(tokens, lambda token: token["kind"] == NAME)
    return count_conflicts(slots, "original") + count_conflicts(
        names, "filler"
    ) <= max_conflicts * size(slots)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, the maximum ``coverage`` and ``reparameterised``.

    Clean documents get false and zero values, as do all documents if the benchmark is empty. Each
    row is evaluated on its own text, even if its id is null or duplicated.
    """
    matches = find_contamination(
        docs, benchmark, config, id_col=id_col, text_col=text_col
    )
    matches_by_doc = matches.groupBy("id", "version").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    joined_df, findings_col = join_findings(docs, matches_by_doc, id_col, text_col)
    defaults = {"n_items": 0, "coverage": 0.0, "reparameterised": False}
    metrics = {
        name: coalesce(col(findings_col)[name], lit(default))
        for name, default in defaults.items()
    }
    return joined_df.withColumns(
        {"contaminated": col(findings_col).isNotNull(), **metrics}
    ).drop(findings_col)
