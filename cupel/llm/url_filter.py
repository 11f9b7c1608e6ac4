"""URL allowlist and blocklist filtering with Bloom filter cascades (Larisch et al., 2017).

The first level of a cascade stores the member keys. The second stores the first level's false
positives among all keys the corpus can query, the third stores the second level's false positives
among the members, and so on until a level has none. Lookups are exact for those keys and cost a few
bytes per rule, so pages are classified map-side instead of being joined to the rules.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from cupel.errors import LimitExceededError
from cupel.frames import materialize, collect_metadata
from cupel.functions.columns import nested_literal
from cupel.llm import bloom
from cupel.llm.workers import prepare_session, text_or_empty
from cupel.session import unique_suffix

ALLOW, BLOCK = "allow", "block"
_SPARK_HASH_SEED = 42
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _level_contains(level: bloom.BloomFilter, depth: int, keys: pa.Array) -> np.ndarray:
    """Test keys against one level. Hashes are salted by depth so collisions differ per level."""
    salt = f"{depth}:".encode()
    key_bytes = keys.cast("large_binary").to_pylist()
    hashes = (xxh64_intdigest(salt + key, _SPARK_HASH_SEED) for key in key_bytes)
    return level.contains(np.fromiter(hashes, np.uint64, len(key_bytes)))


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[bloom.BloomFilter]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. Members match an odd number of levels before the first miss."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            active_indices = active_indices[
                _level_contains(level, depth, keys.take(active_indices))
            ]
            is_member[active_indices] = depth % 2 == 0
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    error_rate: float = 0.01,
    max_bytes: int = 256 << 20,
) -> BloomCascade:
    """Build a cascade that tests whether any ``key`` of ``universe`` is in ``members``.

    The universe is scanned once, and only keys that match the first level are shuffled. Raises
    ``LimitExceededError`` if the cascade would exceed ``max_bytes`` (about 100M keys by default).
    """
    prepare_session(members.sparkSession)
    included, excluded, levels = members, universe, []
    while key_count := included.count():
        level_bytes = bloom.bytes_needed(key_count, error_rate)
        if level_bytes + sum(level.words.nbytes for level in levels) > max_bytes:
            raise LimitExceededError(
                f"the filter cascade needs more than max_bytes={max_bytes}"
            )
        salted_hash = xxhash64(concat(lit(f"{len(levels)}:"), "key")).alias("hash")
        level = bloom.build(included.select(salted_hash), key_count, level_bytes)
        false_positives = _filter_by_level(excluded, level, len(levels))
        if not levels:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        levels.append(level)
        included, excluded = materialize(false_positives), included
    return BloomCascade(levels)


def _filter_by_level(
    keys: DataFrame, level: bloom.BloomFilter, depth: int
) -> DataFrame:
    level_bc = keys.sparkSession.sparkContext.broadcast(level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_keys = batch["key"].unique()
            yield pa.record_batch(
                {
                    "key": unique_keys.filter(
                        _level_contains(level_bc.value, depth, unique_keys)
                    )
                }
            )

    return keys.select("key").mapInArrow(filter_batches, "key string")


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host after the first ``://`` and the path without query or fragment."""
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host), path


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's candidate rule keys, one per applicable (host label count, path length) shape."""

    def build_key(shape: Column, url: Column) -> Column:
        label_count, path_length = shape[0], shape[1]
        domain = array_join(F.slice(url["labels"], -label_count, label_count), ".")
        is_applicable = (label_count <= size(url["labels"])) & (
            path_length <= length(url["path"])
        )
        return when(is_applicable, concat(domain, left(url["path"], path_length)))

    url = struct(split(host, r"\.").alias("labels"), path.alias("path"))
    keys = zip_with(
        nested_literal(shapes, "array<array<int>>"),
        array_repeat(url, len(shapes)),
        build_key,
    )
    return array_compact(keys)


def _build_rule_table(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    path = when(path.rlike("^[^/]"), concat(lit("/"), path)).otherwise(path)
    return (
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    url_col: str = "url",
    **cascade_options: float,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` without shuffling pages.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule takes precedence, with ties broken by the longer host. A rule
    listed as both allow and block blocks. Rules without a host or a valid verdict are ignored.

    Unmatched URLs get ``default``. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate rows get the same verdict.
    """
    rule_table = materialize(_build_rule_table(rules))
    shapes = collect_metadata(
        rule_table.select("labels", "path_length").distinct(), "shapes of rules"
    )
    host, path = extract_host_and_path(text_or_empty(url_col))
    keys = _keys(host, path, sorted(shapes, reverse=True))
    universe = pages.select(explode(keys).alias("key"))
    cascades_bc = pages.sparkSession.sparkContext.broadcast(
        (
            build_cascade(rule_table, universe, **cascade_options),
            build_cascade(rule_table.filter("blocks"), rule_table, **cascade_options),
        )
    )

    def match_rules(candidates: pa.Array) -> pa.Array:
        rule_cascade, block_cascade = cascades_bc.value
        flat_keys = candidates.flatten().dictionary_encode()
        match_indices = np.flatnonzero(
            rule_cascade.contains(flat_keys.dictionary)[flat_keys.indices.to_numpy()]
        )
        matched_keys = flat_keys.take(match_indices).dictionary_decode()
        row_indices = candidates.value_parent_indices().to_numpy()[match_indices]
        best_matches = [None] * len(candidates)
        for row, *rule in zip(
            row_indices,
            matched_keys.to_pylist(),
            block_cascade.contains(matched_keys),
            strict=True,
        ):
            if not best_matches[row] or len(rule[0]) > len(best_matches[row][0]):
                best_matches[row] = rule[0], BLOCK if rule[1] else ALLOW
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    match_col = f"_{unique_suffix()}"
    rule = col(match_col)["rule"]
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return (
        pages.withColumn(
            match_col, arrow_udf(match_rules, "rule string, verdict string")(keys)
        )
        .withColumns({"host": host, "path": path, "rule": rule, "verdict": verdict})
        .drop(match_col)
    )
