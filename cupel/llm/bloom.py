"""A Bloom filter over 64-bit hashes, built with Spark and queried from Python tasks."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

# Double hashing: the low bits give the first bit position and the high bits give the probe stride.
_LOW_BITS = 36


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    probes: int

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        candidates = np.arange(len(hashes))
        positions = hashes & np.uint64((1 << _LOW_BITS) - 1)
        for _ in range(self.probes):
            positions &= np.uint64(64 * len(self.words) - 1)
            words = self.words[(positions >> np.uint64(6)).view(np.int64)]
            hits = np.flatnonzero((words >> (positions & np.uint64(63))) & np.uint64(1))
            candidates = candidates[hits]
            positions = positions[hits] + (
                (hashes[candidates] >> np.uint64(_LOW_BITS)) | np.uint64(1)
            )
        found = np.zeros(len(hashes), bool)
        found[candidates] = True
        return found


def bytes_needed(num_keys: int, false_positive_rate: float) -> int:
    """Return the smallest power-of-two size in bytes that meets the target false-positive rate."""
    num_bits = -num_keys * math.log(false_positive_rate) / math.log(2) ** 2
    return 1 << math.ceil(math.log2(max(num_bits / 8, 8)))


def build(hashes_df: DataFrame, num_keys: int, max_bytes: int) -> BloomFilter:
    """Build a filter of at most ``max_bytes`` from the ``num_keys`` values in column ``hash``.

    Bits are combined map-side, so the driver collects at most one row per 64-bit word.
    """
    num_bits = 64 << (max(max_bytes // 8, 1).bit_length() - 1)
    num_probes = min(max(round(num_bits / max(num_keys, 1) * math.log(2)), 1), 16)
    first_bit = col("hash").bitwiseAND((1 << _LOW_BITS) - 1)
    stride = shiftrightunsigned("hash", _LOW_BITS).bitwiseOR(1)
    positions = array(
        *((first_bit + stride * probe) % num_bits for probe in range(num_probes))
    )
    nonzero_words = (
        hashes_df.select(explode(positions).alias("place"))
        .groupBy(shiftright("place", 6).alias("position"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))").alias("word"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words["position"].to_numpy()] = nonzero_words["word"].to_numpy()
    return BloomFilter(words.view(np.uint64), num_probes)
