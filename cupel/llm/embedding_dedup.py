"""Near-duplicate detection for embeddings using E8 lattice hashing and exact verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to its home cell and its
probe cells in every hash table, where cosine similarities are computed by matrix multiplication.
Skewed cells are split into tiles of bounded size. A pair is counted only in the first cell where it
collides, which can be derived from the two vectors alone. Tasks therefore never emit all matching
pairs, only a link count and one spanning edge per vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cupel.frames import materialize
from cupel.functions.columns import column
from cupel.llm import lattice
from cupel.llm.groups import with_component_id
from cupel.llm.workers import prepare_session

_TILE_KEYS = ("cell", "low_slice", "high_slice")
_BATCH_ROWS = 512


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    Pairs with a cosine similarity of at least ``min_cosine`` are linked. ``recall`` is the target
    recall for pairs exactly at that threshold.

    Cells are sized to hold ``cell_rows`` unrelated vectors. A cell with more than ``slice_rows``
    rows is split into slices of about that size, and each pair of slices is compared as one tile.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    probes: int = 2
    cell_rows: int = 250
    slice_rows: int = 2000

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")


def find_near_duplicate_vectors(
    df: DataFrame,
    config: SearchConfig | None = None,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other directly linked rows, including identical vectors and duplicate
    rows. ``component_id`` is the smallest id in the connected component, and that row is kept.
    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
    linked. Vectors of different dimensions are never linked to each other. A row with a null id can
    be linked, but its id is ignored when choosing the component id.
    """
    config = config or SearchConfig()
    prepare_session(df.sparkSession)
    vector = column(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    vectors_df = (
        df.select(column(id_col), valid_vector)
        .toDF("id", "vector")
        .withColumn("digest", digest)
    )
    distinct_df = materialize(
        vectors_df.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    hashing = lattice.tune_lattice_hash(
        distinct_df.count(),
        config.min_cosine,
        config.recall,
        config.probes,
        config.cell_rows,
    )
    verify = partial(_verify_tiles, hashing=hashing, min_cosine=config.min_cosine)
    matches_df = materialize(
        _partition_into_tiles(
            distinct_df.select("node", "copies", "vector"), hashing, config.slice_rows
        ).mapInArrow(verify, "node bigint, leader bigint, links bigint")
    )
    edges_df = matches_df.select("node", "leader").toDF("a", "b")
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = with_component_id(distinct_df.drop("vector"), edges_df).join(
        degrees_df, "node", "left"
    )
    component_id = coalesce("component_id", "id")
    return vectors_df.join(materialize(components_df), "digest", "left").select(
        col("id").alias(id_col),
        expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def _to_matrix_with_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors of the same dimension to a float64 matrix and return it with its row norms.
    Rows are scaled by a power of two, which is lossless and prevents overflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _assign_cells(
    batches: Iterator[pa.RecordBatch], hashing: lattice.LatticeHash
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of vectors of the same dimension, along with their lattice cells."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), _BATCH_ROWS):
                chunk = same_dim_batch.slice(start, _BATCH_ROWS)
                matrix, norms = _to_matrix_with_norms(chunk["vector"])
                yield chunk, hashing.cells(matrix / norms[:, None])


def _partition_into_tiles(
    vectors_df: DataFrame, hashing: lattice.LatticeHash, slice_rows: int
) -> DataFrame:
    """Replicate each vector to its tiles, then repartition and sort so each tile is contiguous."""

    def emit_cell_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"cell": cells.ravel()})
            for _, cells in _assign_cells(batches, hashing)
        )

    def explode_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, cells in _assign_cells(batches, hashing):
            row_indices, _, probe_indices = np.indices(cells.shape).reshape(3, -1)
            exploded = chunk.take(row_indices).append_column(
                "cell", pa.array(cells.ravel())
            )
            yield exploded.append_column("at_home", pa.array(probe_indices == 0))

    skewed_cells_df = materialize(
        vectors_df.select("vector")
        .mapInArrow(emit_cell_keys, "cell bigint")
        .groupBy("cell")
        .agg(ceil(count("*") / slice_rows).alias("slices"))
        .filter("slices > 1")
    )
    schema = StructType(
        [*vectors_df.schema, *StructType.fromDDL("cell bigint, at_home boolean")]
    )
    num_slices = coalesce("slices", lit(1))
    return (
        vectors_df.mapInArrow(explode_by_cell, schema)
        .join(skewed_cells_df, "cell", "left")
        .withColumn("slice", pmod(xxhash64("node"), num_slices))
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .withColumn("low_slice", least("slice", "other"))
        .withColumn("high_slice", greatest("slice", "other"))
        .drop("slices", "other")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per tile, buffering one tile at a time."""
    chunks, current_key = [], None
    for batch in filter(len, batches):
        keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS], axis=1)
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            if chunks and keys[start].tolist() != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch.slice(start, end - start))
            current_key = keys[start].tolist()
    if chunks:
        yield pa.concat_batches(chunks)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], hashing: lattice.LatticeHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for tile in _rebatch_by_tile(batches):
        if len(tile) < 2 or not tile["at_home"].true_count:
            continue
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in _find_similar_pairs(tile, hashing, min_cosine):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            roots = _merged(roots, a, b)
        if link_counts.any():
            result = pa.record_batch(
                {"node": nodes, "leader": nodes[roots], "links": link_counts}
            )
            yield result.filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, hashing: lattice.LatticeHash, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, block by block, the row indices of similar pairs that first collide in this tile."""
    cell, low_slice, high_slice = (tile[name][0].as_py() for name in _TILE_KEYS)
    matrix, norms = _to_matrix_with_norms(tile["vector"])
    is_home_cell = tile["at_home"].to_numpy(zero_copy_only=False)
    slice_ids = tile["slice"].to_numpy()
    home_indices = np.flatnonzero(is_home_cell)
    for start in range(0, len(home_indices), _BATCH_ROWS):
        block = home_indices[start : start + _BATCH_ROWS]
        similarities = matrix[block] @ matrix.T
        similarities /= np.outer(norms[block], norms)
        a, b = np.divmod(np.flatnonzero(similarities >= min_cosine), len(tile))
        a = block[a]
        dedup_mask = (~is_home_cell[b] | (a < b)) & (
            (slice_ids[a] != slice_ids[b]) | (low_slice == high_slice)
        )
        if dedup_mask.any():
            a, b = a[dedup_mask], b[dedup_mask]
            matched_indices = np.flatnonzero(np.bincount(np.concatenate([a, b])))
            cells = np.zeros((len(tile), hashing.tables, hashing.probes + 1), np.int64)
            cells[matched_indices] = hashing.cells(
                matrix[matched_indices] / norms[matched_indices, None]
            )
            is_first_collision = _first_collision_cells(cells, a, b) == cell
            yield a[is_first_collision], b[is_first_collision]


def _first_collision_cells(
    cells: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each pair's cell in the first table where it collides. Ties go to the lower key."""
    collision_cells = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    for table in cells.transpose(1, 0, 2):
        cells_a = table[a[pending]]
        cells_b = table[b[pending]]
        home_a, home_b = cells_a[:, 0], cells_b[:, 0]
        collides_at_a = (cells_b == home_a[:, None]).any(axis=1)
        collides_at_b = (cells_a == home_b[:, None]).any(axis=1)
        collision_cells[pending] = np.where(
            collides_at_a & (~collides_at_b | (home_a < home_b)), home_a, home_b
        )
        pending = pending[~(collides_at_a | collides_at_b)]
    return collision_cells


def _merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Vectorized union-find: attach each root to its smallest adjacent root and compress paths."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
