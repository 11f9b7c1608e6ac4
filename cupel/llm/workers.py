"""Run per-text Python functions on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cupel.frames import materialize
from cupel.functions.columns import column
from cupel.session import apply_defaults, unique_suffix
from cupel.shipping import ship_library

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 1000
# Cap the batch size: with long texts, Spark's default batch is copied several times off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_session(spark: SparkSession) -> None:
    """Apply default session configs and ship the library to executors that do not have it."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def text_hash(text_col: str) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty(text_col))


def join_findings(
    docs: DataFrame, findings: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left join ``findings`` (id, version, ...) to the documents as a struct, null if unmatched.

    Returns the joined DataFrame and the struct column's name, which is generated to avoid
    colliding with the document columns.
    """
    findings_col = f"_{unique_suffix()}"
    finding = col(findings_col)
    join_condition = column(id_col).eqNullSafe(finding["id"]) & (
        text_hash(text_col) == finding["version"]
    )
    return (
        docs.join(
            materialize(findings.select(struct("*").alias(findings_col))),
            join_condition,
            "left",
        ),
        findings_col,
    )


def slices(values: pa.Array) -> Iterator[slice]:
    """Divide a string or binary array into slices of about 1 MB without splitting any value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast("large_binary").to_pylist()
    ]


def iter_text_batches(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield all of a task's texts in batches of about ``target_bytes``."""
    texts, buffered_bytes = [], 0
    chunks = (batch[row_slice] for batch in batches for row_slice in slices(batch))
    for text in chain.from_iterable(map(strings, chunks)):
        texts.append(text)
        buffered_bytes += len(text) + _BYTES_PER_ROW
        if buffered_bytes >= target_bytes:
            yield texts
            texts, buffered_bytes = [], 0
    if texts:
        yield texts
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[str], Any]],
    return_ddl: str,
):
    """Create an Arrow UDF over texts. Each task calls ``func_factory`` once to get its function."""
    prepare_session(spark)
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def map_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in iter_text_batches(batches):
            yield pa.array([func(text) for text in texts], arrow_type)

    return arrow_udf(map_texts, return_type)


def explode_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    expand: Callable[[list[str]], Sequence[np.ndarray | pa.Array]],
    return_ddl: str,
) -> DataFrame:
    """Expand each document into zero or more rows of ``id``, ``version`` and ``return_ddl`` columns.

    ``expand`` takes a list of texts and returns the source text index of each output row, followed
    by the output columns.
    """
    prepare_session(docs.sparkSession)
    source = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    source = source.withColumn("version", text_hash("text"))
    schema = StructType([*source.drop("text").schema, *StructType.fromDDL(return_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                doc_indices, *columns = expand(strings(batch["text"][row_slice]))
                keys = (
                    batch[name][row_slice].take(doc_indices)
                    for name in ("id", "version")
                )
                yield pa.record_batch([*keys, *columns], arrow_schema.names).cast(
                    arrow_schema
                )

    return source.mapInArrow(explode_batches, schema)
