"""Vectorized byte-pair encoding, implemented as a tree reduction over a monoid.

Encodings form a monoid: the empty encoding is the identity, and joining two encodings gives the
encoding of their concatenated inputs. A piece is encoded by encoding its halves and joining them.
Nodes at the same depth are processed together across all pieces using array operations.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if each
adjacent pair is the encoding of that pair's bytes, since the first merge to cross a boundary would
also cross it in the isolated pair. So once a re-encoded window around the split point keeps its
first and last tokens, every adjacent pair comes from a valid encoding and the rest is final.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

type Ranks = Mapping[bytes, int]

_LEAF_BYTES = 4
# Longer windows are rare, so they fall back to a per-window heap merge.
_MAX_VECTORIZED_WIDTH = 32
_FAN_IN = 4096
_INDEX_BITS = 18
_INSIDE, _NEVER = -1, np.iinfo(np.int32).max


def merge_by_rank(data: bytes, ranks: Ranks) -> list[int]:
    """Encode ``data`` by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    size, get_rank = len(data), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(data[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(data[start : next_start[end]])) is not None:
            heapq.heappush(heap, (rank, start, next_start[end]))
    tokens, pos = [], 0
    while pos < size:
        tokens.append(ranks[data[pos : next_start[pos]]])
        pos = next_start[pos]
    return tokens


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each pair to a unique, evenly distributed key whose top bits index a sorted table."""
    return (left.astype(np.uint64) << 32 | right.astype(np.uint64)) * np.uint64(
        0x9E3779B97F4A7C15
    )


class Vocabulary:
    """Token ranks and the lookup tables used for vectorized merging."""

    def __init__(self, ranks: Ranks):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Unused ids map to null, as does a trailing sentinel entry for all out-of-range ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )
        self.sizes = np.array(
            [len(id_to_token.get(i, "")) for i in range(len(self._tokens))]
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        order = np.argsort(_pair_keys(left, right))
        self._keys = np.append(_pair_keys(left, right)[order], np.iinfo(np.uint64).max)
        self._merged = np.append(merged[order], np.int32(_NEVER))
        prefixes = np.arange(1 << _INDEX_BITS, dtype=np.uint64) << (64 - _INDEX_BITS)
        self._index = np.searchsorted(self._keys, prefixes).astype(np.int32)
        self.byte_merges = self.merged(
            *np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij")
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair, or ``_NEVER`` if the pair cannot merge."""
        keys = _pair_keys(left, right).ravel()
        positions = self._index[(keys >> (64 - _INDEX_BITS)).view(np.int64)]
        pending = np.arange(len(keys))
        while len(pending := pending[self._keys[positions[pending]] < keys[pending]]):
            positions[pending] += 1
        merged_ids = np.where(
            self._keys[positions] == keys, self._merged[positions], _NEVER
        )
        return merged_ids.reshape(left.shape)

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids for each piece. A piece in the vocabulary maps to a single token."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece_ids = np.array(
            [self.ranks.get(piece, _INSIDE) for piece in pieces], np.int32
        )
        ends = np.cumsum(sizes)
        forest = _MergeForest(self, b"".join(pieces))
        forest.token_at[(ends - sizes)[piece_ids != _INSIDE]] = piece_ids[
            piece_ids != _INSIDE
        ]
        forest.reduce((ends - sizes)[piece_ids == _INSIDE], ends[piece_ids == _INSIDE])
        starts = np.flatnonzero(forest.token_at != _INSIDE)
        offsets = np.searchsorted(starts, np.concatenate(([0], ends)))
        return pa.ListArray.from_arrays(offsets, forest.token_at[starts])

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is unknown.

        Uses a tree reduction in which each leaf concatenates up to ``_FAN_IN`` tokens.
        """
        if len(ids) > _FAN_IN:
            halves = [self.decode(half) for half in np.array_split(ids, 2)]
            return None if None in halves else b"".join(halves)
        tokens = self._tokens.take(
            np.minimum(ids.astype(np.uint64), len(self._tokens) - 1)
        )
        if tokens.null_count:
            return None
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


class _MergeForest:
    """Merge state for concatenated pieces. ``token_at`` stores each token id at its start offset.

    Methods take disjoint byte ranges as arrays of ``low`` and ``high`` offsets.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes):
        self._vocabulary = vocabulary
        self._data = np.frombuffer(data, np.uint8)
        self.token_at = np.full(len(data), _INSIDE, np.int32)

    def reduce(self, low: np.ndarray, high: np.ndarray) -> None:
        is_leaf = high - low <= _LEAF_BYTES
        self._encode_directly(low[is_leaf], high[is_leaf])
        low, high = low[~is_leaf], high[~is_leaf]
        if len(low):
            # Splitting at a power of two keeps the boundary tokens stable in long runs.
            middle = low + (1 << np.rint(np.log2((high - low) / 2)).astype(np.int64))
            self.reduce(np.concatenate([low, middle]), np.concatenate([middle, high]))
            self._join(low, middle, high)

    def _join(self, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> None:
        """Re-encode a window at each split, doubling each side until its outer token is stable."""
        old_tokens = self.token_at.copy()
        boundaries = np.append(np.flatnonzero(old_tokens != _INSIDE), len(old_tokens))
        first, split, last = (
            np.searchsorted(boundaries, offsets) for offsets in (low, middle, high)
        )
        left, right = split - 1, split + 1
        while len(split):
            self._encode_directly(boundaries[left], boundaries[right])
            grow_left, grow_right = (
                can_grow
                & (self.token_at[boundaries[outer]] != old_tokens[boundaries[outer]])
                for can_grow, outer in ((left > first, left), (right < last, right - 1))
            )
            left = np.where(grow_left, np.maximum(2 * left - split, first), left)
            right = np.where(grow_right, np.minimum(2 * right - split, last), right)
            unstable = np.stack([first, left, split, right, last])[
                :, grow_left | grow_right
            ]
            first, left, split, right, last = unstable

    def _encode_directly(self, low: np.ndarray, high: np.ndarray) -> None:
        sizes = high - low
        is_long = sizes > _MAX_VECTORIZED_WIDTH
        for start, end in zip(low[is_long], high[is_long], strict=True):
            self.token_at[start:end] = _INSIDE
            tokens = merge_by_rank(
                self._data[start:end].tobytes(), self._vocabulary.ranks
            )
            self._write(np.array([start]), np.array([tokens]))
        self._merge_in_bulk(low[~is_long], sizes[~is_long])

    def _merge_in_bulk(self, low: np.ndarray, sizes: np.ndarray) -> None:
        """Encode windows as rows of a matrix that shrinks by one column per merge. A window is
        added when the matrix width equals its size, and removed when it has no mergeable pairs.
        """
        vocabulary = self._vocabulary
        max_width = sizes.max(initial=0)
        starts, tokens, merges = low[:0], *np.zeros((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            offsets = low[sizes == width, None] + np.arange(width)
            self.token_at[offsets] = _INSIDE
            raw = self._data[offsets]
            starts = np.concatenate([starts, offsets[:, 0]])
            tokens = np.vstack([tokens, vocabulary.byte_ids[raw]])
            merges = np.vstack(
                [merges, vocabulary.byte_merges[raw, np.roll(raw, -1, axis=1)]]
            )
            merges[:, -1] = _NEVER

            cols = merges.argmin(axis=1)
            min_ranks = merges[np.arange(len(cols)), cols]
            can_merge = min_ranks != _NEVER
            self._write(starts[~can_merge], tokens[~can_merge])
            keep_mask = can_merge[:, None] & (np.arange(width) != cols[:, None] + 1)
            starts, cols, min_ranks = (
                starts[can_merge],
                cols[can_merge],
                min_ranks[can_merge],
            )
            tokens, merges = (
                arr[keep_mask].reshape(len(cols), width - 1) for arr in (tokens, merges)
            )
            rows = np.arange(len(cols))
            tokens[rows, cols] = min_ranks
            # At either end of a row, these writes wrap to the last column, which is reset above.
            merges[rows, cols - 1] = vocabulary.merged(
                tokens[rows, cols - 1], min_ranks
            )
            merges[rows, cols] = vocabulary.merged(
                min_ranks, tokens[rows, cols + 2 - width]
            )

    def _write(self, starts: np.ndarray, tokens: np.ndarray) -> None:
        sizes = self._vocabulary.sizes[tokens]
        self.token_at[starts[:, None] + np.cumsum(sizes, axis=1) - sizes] = tokens
