"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within r / 2 of both.
Each distinct fingerprint emits those variants, and a shuffle on the variant co-locates close pairs.
Bucket size is bounded by the number of variants per fingerprint (65 for r = 2), regardless of
corpus size or skew.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first, lit, split, struct
from xxhash import xxh64_intdigest

from cupel.frames import materialize
from cupel.functions.columns import column
from cupel.llm.groups import with_component_id
from cupel.llm.workers import text_or_empty, text_udf, text_hash
from cupel.session import unique_suffix

HASH_SEED = 42
_VOTE_BATCH_SIZE = 50_000


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. Duplicate shingles count.
    A text with too few words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting all near-duplicate fingerprints in ``node``.

    Each bucket forms a star graph centred on the member nearest to the variant. That member is
    within ``max_distance`` of both endpoints of any pair whose midpoint is the variant, so the
    stars give the same connected components as an all-pairs comparison.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_flips)
    ]
    signed_masks_csv = ",".join(map(str, np.array(masks, np.uint64).view(np.int64)))
    mask_array = split(lit(signed_masks_csv), ",").cast("array<bigint>")
    variants = nodes.select("node", explode(mask_array).alias("mask"))
    bucket_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(node ^ variant)"), "node"
    )
    return (
        variants.selectExpr("node", "node ^ mask AS variant")
        .select(
            first("node").over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
            "node",
        )
        .toDF("a", "b")
        .filter(expr("bit_count(a ^ b)").between(1, max_distance))
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    component is labelled with its smallest non-null id. Rows with a null id are still grouped.
    Null, empty and blank texts all have fingerprint zero. Duplicate rows are preserved.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    fingerprint_udf = text_udf(
        docs.sparkSession,
        lambda: partial(fingerprint, shingle_words=shingle_words),
        "bigint",
    )
    fingerprints = materialize(
        docs.select(
            column(id_col).alias("id"),
            fingerprint_udf(text_or_empty(text_col)).alias("node"),
        )
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    edges = find_near_duplicate_edges(
        nodes.select("node").repartition(_num_partitions(docs), "node"), max_distance
    )
    return fingerprints.join(
        materialize(with_component_id(nodes, edges)), "node"
    ).select(col("id").alias(id_col), col("node").alias("fingerprint"), "component_id")


def _num_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Fingerprints fan out, so size must not set parallelism."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Exact duplicate rows are kept once. Ties between equal or null ids are broken by text hash, and
    null ids sort last.
    """
    doc_id = column(id_col)
    key_col = f"_{unique_suffix()}"
    sort_key = struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        text_hash(text_col).alias("text"),
    )
    keyed_docs = docs.select(sort_key.alias("doc_id"), column(text_col).alias("text"))
    duplicate_keys = materialize(
        find_near_duplicate_groups(keyed_docs, **options)
        .groupBy(col("doc_id").alias(key_col))
        .agg(
            expr("bool_or(doc_id = component_id) AS leads"), expr("count(*) AS copies")
        )
        .filter("NOT leads OR copies > 1")
    )
    unique_docs = docs.join(
        duplicate_keys.select(key_col), sort_key == col(key_col), "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("leads").select(key_col)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = docs.join(
        repeated_canonical_keys, sort_key == col(key_col), "left_semi"
    ).withColumn(key_col, sort_key)
    return unique_docs.unionByName(
        canonical_copies.dropDuplicates([key_col]).drop(key_col)
    )
