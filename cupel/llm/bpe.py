"""Byte-level byte-pair encoding (BPE) and decoding of a corpus with a fixed vocabulary.

Each task pre-tokenizes a few megabytes of text into pieces, encodes each distinct piece once using
the tree reduction in :mod:`cupel.llm.bpe_tree`, and regroups the token ids by document.
"""

import base64
import os
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from cupel.errors import LimitExceededError
from cupel.functions.columns import column
from cupel.llm.bpe_tree import Ranks, Vocabulary
from cupel.llm.workers import prepare_session, iter_text_batches, text_or_empty
from cupel.session import unique_suffix

# The public pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_BATCH_BYTES = 2 << 20


def read_ranks(path: str | None = None, max_bytes: int = 64 << 20) -> dict[bytes, int]:
    """Read a rank file containing one base64-encoded token and its id per line.

    Defaults to ``DEFAULT_RANKS`` in the ``TOKENIZER_DIR`` directory.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    if os.path.getsize(path) > max_bytes:
        raise LimitExceededError(
            f"{path} is over max_bytes={max_bytes}, too large to send to every task"
        )
    with open(path, "rb") as rank_file:
        fields = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in fields}


def encode_texts(
    texts: list[str], vocabulary: Vocabulary, pattern: str
) -> list[np.ndarray]:
    """Return the token ids for each text, encoding every match of ``pattern`` independently."""
    pretokenize = regex.compile(pattern).findall
    pieces = [pa.array(pretokenize(text), pa.large_string()) for text in texts]
    distinct = pa.concat_arrays(pieces).cast(pa.large_binary()).dictionary_encode()
    encoded = vocabulary.encode(distinct.dictionary.to_pylist()).take(distinct.indices)
    ends = encoded.offsets.to_numpy()[
        np.cumsum([len(doc_pieces) for doc_pieces in pieces])
    ]
    return np.split(encoded.values.to_numpy(), ends[:-1])


class Tokenizer:
    """Encodes and decodes columns without a shuffle. Special tokens are not used."""

    def __init__(self, spark: SparkSession, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        prepare_session(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))
        self._pattern = pattern

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | None = None) -> Self:
        return cls(spark, read_ranks(path))

    def encode(
        self, docs: DataFrame, *, text_col: str = "text", packed: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` as an array or, if ``packed``, as little-endian uint32 binary.

        Null or empty text produces no ids. Rows are encoded independently, including duplicates.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                yield (
                    _pack_token_ids(ids)
                    if packed
                    else pa.array(ids, pa.list_(pa.int32()))
                )

        # Mark as nondeterministic so the optimizer doesn't rerun the UDF for every use of the ids.
        encode_udf = arrow_udf(
            encode_batches, "binary" if packed else "array<int>"
        ).asNondeterministic()
        return docs.withColumn("token_ids", encode_udf(text_or_empty(text_col)))

    def decode(self, df: DataFrame, *, ids_col: str = "token_ids") -> DataFrame:
        """Decode array or packed ids to bytes in ``decoded``. Null or unknown ids produce null."""

        def decode_batch(batch: pa.Array) -> pa.Array:
            return self._decoded(map(_unpack_token_ids, batch))

        return df.withColumn(
            "decoded", arrow_udf(decode_batch, "binary")(column(ids_col))
        )

    def round_trip(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Encode and decode in one Python worker, adding packed ``token_ids`` and ``decoded``."""
        field_names = ["token_ids", "decoded"]
        temp_col = f"_{unique_suffix()}"

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [_pack_token_ids(ids), self._decoded(ids)], field_names
                )

        result = arrow_udf(encode_and_decode, "token_ids binary, decoded binary")(
            text_or_empty(text_col)
        )
        output_cols = {name: col(temp_col)[name] for name in field_names}
        return docs.withColumn(temp_col, result).withColumns(output_cols).drop(temp_col)

    def _encoded(self, batches: Iterable[pa.Array]) -> Iterator[list[np.ndarray]]:
        for texts in iter_text_batches(batches, _BATCH_BYTES):
            yield encode_texts(texts, self._vocabulary.value, self._pattern)

    def _decoded(self, documents: Iterable[np.ndarray]) -> pa.Array:
        return pa.array(map(self._vocabulary.value.decode, documents), pa.binary())


def _pack_token_ids(documents: Iterable[np.ndarray]) -> pa.Array:
    return pa.array((ids.astype("<u4").tobytes() for ids in documents), pa.binary())


def _unpack_token_ids(ids: pa.Scalar) -> np.ndarray:
    """Convert array or packed ids to a NumPy array, using -1 for null or truncated values."""
    if isinstance(ids, pa.ListScalar) and ids.is_valid:
        return ids.values.fill_null(-1).to_numpy()
    is_well_formed = ids.is_valid and len(ids.as_buffer()) % 4 == 0
    return np.frombuffer(ids.as_buffer(), "<u4") if is_well_formed else np.array([-1])
