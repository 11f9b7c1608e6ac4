"""Base class and helpers shared by the CSV and JSON readers.

Both read values as strings and cast them afterwards. An invalid value therefore does not fail its
record or file, and values that cannot be cast can be rescued alongside the typed columns.
"""

from abc import abstractmethod
from codecs import BOM_UTF8
from collections.abc import Collection
from contextlib import AbstractContextManager
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    decode,
    encode,
    from_csv,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType

from cupel import storage
from cupel.functions.columns import with_pushdown_barrier
from cupel.functions.text_types import fit, normalize_number_format
from cupel.sources.landing import FileSet
from cupel.sources.settings import TableSettings, is_option_enabled

# Two strings: the record's non-null named fields as canonical JSON, and any remaining content.
ORIGINAL_VALUES = "_ingest_as_sent"
# The raw record text, and whether it is a single line of the source file.
RAW_RECORD = "_ingest_raw_record"
IS_LINE = "_ingest_is_line"
# The record's first parse error, or null. Only declared types are enforced: a value that does not
# match an inferred type is rescued, but does not count as an error.
PARSE_ERROR = "_ingest_fault"

# An unsplittable file causes a straggler if it exceeds the bytes per core, clamped to this range.
MIN_STRAGGLER_BYTES = 2**20
LARGEST_TASK_BYTES = 256 * 2**20
# Opening a small file costs more than reading it. Files up to this size are read whole, only once,
# and are grouped into tasks by total size rather than by file count.
SMALL_FILE_BYTES = 2**20
SMALL_FILES_TASK_BYTES = 16 * 2**20


class FilesBySize(NamedTuple):
    """The contents of ``small`` files (up to ``limit`` bytes) and the set of larger files, if any."""

    small: DataFrame
    limit: int
    bulk: FileSet | None


class RecordReader(AbstractContextManager):
    """Base reader for a table's files in one format. Unpersists cached data on context exit."""

    file_format: str

    def __init__(self, files: FileSet, settings: TableSettings):
        self.files = files
        self.settings = settings
        self.options = settings.options(self.file_format)
        self.infers_types = is_option_enabled(self.options, "inferschema", default=True)
        self.declared_names = [field.name.lower() for field in settings.declared()]
        self._cached: list[DataFrame] = []
        self._is_open = False

    def __enter__(self) -> Self:
        self._is_open = True
        return self

    def __exit__(self, *_) -> None:
        self._is_open = False
        for df in self._cached:
            df.unpersist()

    @abstractmethod
    def discover(self, typed_already: Collection[str] = ()) -> StructType:
        """Infer the files' schema. Columns in ``typed_already`` may be returned with any type."""

    @abstractmethod
    def typed(self, schema: StructType) -> DataFrame:
        """Return one typed row per record, including malformed records.

        The result has the ``schema`` columns, the rescued data, the file path and format, and the
        four internal columns defined at the top of this module.
        """

    def scan_lines(self) -> DataFrame:
        """Read decoded lines without line endings, with the :func:`with_file_metadata` columns."""
        if "linesep" in self.options:
            lines_df = self._stream_lines(self.files)
        else:
            small_files_df, threshold, large_files = self.by_size
            lines_df = _split_lines(small_files_df)
            if large_files:
                lines_df = lines_df.unionByName(
                    self._stream_lines(large_files, larger_than=threshold)
                )
        return lines_df.withColumn("text", strip_trailing_cr(self.decoded(col("text"))))

    def _stream_lines(self, files: FileSet, larger_than: int = 0) -> DataFrame:
        reader = files.spark.read.format("text")
        reader = reader.option("lineSep", self.options.get("linesep", "\n"))
        scan_df = files.scan(reader, self.file_format)
        return with_file_metadata(
            scan_df.filter(col("_metadata.file_size") > larger_than), col("value")
        )

    @cached_property
    def by_size(self) -> FilesBySize:
        """The files split by size. Within the reader's context, small files are cached for reuse."""
        spark = self.files.spark
        size = col("size_bytes")
        contents_df = self.files.contents(self.file_format)
        sizes_df = self.files.sizes(self.file_format)
        threshold = min(SMALL_FILE_BYTES, storage.get_max_split_bytes(spark))
        cores = spark.sparkContext.defaultParallelism
        aggregates = F.sum(when(size <= threshold, size)), bool_or(size > threshold)
        small_bytes, has_large_files = (
            sizes_df.select(size).coalesce(cores).agg(*aggregates).collect()[0]
        )
        num_partitions = cores * (
            (small_bytes or 0) // (cores * SMALL_FILES_TASK_BYTES) + 1
        )
        small_files_df = contents_df.filter(size <= threshold).repartition(
            num_partitions, "uri"
        )
        large_files = (
            self.files.around(sizes_df.filter(size > threshold))
            if has_large_files
            else None
        )
        return FilesBySize(
            self.keep(small_files_df) if self._is_open else small_files_df,
            threshold,
            large_files,
        )

    def decoded(self, raw: Column) -> Column:
        encoding = self.options.get("encoding")
        return decode(raw.cast("binary"), encoding) if encoding else raw

    def keep(self, rows: DataFrame) -> DataFrame:
        self._cached.append(rows.persist())
        return rows

    def fit(self, text: Column, data_type: DataType) -> Column:
        formats = self.options.get("dateformat"), self.options.get("timestampformat")
        is_numeric = isinstance(data_type, NumericType)
        return fit(
            self.without_locale(text) if is_numeric else text, data_type, *formats
        )

    def without_locale(self, text: Column) -> Column:
        """Normalize locale-specific number formatting. JSON numbers are locale-independent."""
        if "locale" not in self.options or self.file_format == "json":
            return text
        return normalize_number_format(text, self._decimal_mark)

    @cached_property
    def _decimal_mark(self) -> str:
        """The locale's decimal separator, detected by having Spark parse '1,5'."""
        options = {"locale": self.options["locale"], "sep": ";"}
        probe = from_csv(lit("1,5"), "number decimal(9, 1)", options)["number"]
        return "," if self.files.spark.range(1).select(probe).first()[0] == 1.5 else "."

    def unless_null_marker(self, text: Column) -> Column:
        null_value = self.options.get("nullvalue")
        return text if null_value is None else when(text != null_value, text)


def with_file_metadata(scan_df: DataFrame, text: Column) -> DataFrame:
    """Select ``text`` with the source file's ``uri`` and ``size_bytes``.

    The first row of each file has that file's lowest ``scan_order``.
    """
    scan_order = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    size = col("_metadata.file_size").alias("size_bytes")
    return scan_df.select(
        "uri", size, scan_order.alias("scan_order"), text.alias("text")
    )


def _split_lines(contents_df: DataFrame) -> DataFrame:
    """Split file contents into lines, matching Spark's text source byte for byte."""
    content = col("content")
    start = when(
        substring(content, 1, len(BOM_UTF8)) == BOM_UTF8, len(BOM_UTF8)
    ).otherwise(0)
    end = length(content) - (substring(content, -1, 1) == b"\n").cast("int")
    # Latin-1 maps every byte to a character, so splitting does not corrupt other encodings.
    lines = split(
        decode(substring(content, start + 1, end - start), "ISO-8859-1"), "\n"
    )
    return (
        contents_df.filter(length(content) > start)
        .select("uri", "size_bytes", posexplode(lines).alias("scan_order", "text"))
        .withColumn(
            "text", with_pushdown_barrier(encode("text", "ISO-8859-1").cast("string"))
        )
    )


def first_line_per_file(
    lines_df: DataFrame, value: Column, *aggregates: Column
) -> DataFrame:
    """Return each file's first-line ``value`` as ``first``, plus ``size_bytes`` and aggregates."""
    # collect_set makes Spark use hash aggregation. String aggregates alone would sort the lines.
    size = collect_set("size_bytes")[0].alias("size_bytes")
    first_value = min_by(value, "scan_order").alias("first")
    return lines_df.groupBy("uri").agg(first_value, size, *aggregates)


class FileSizes(NamedTuple):
    files: int
    total: int
    largest: int

    @classmethod
    def of(cls, listing_df: DataFrame) -> Self:
        stats = listing_df.agg(
            count("*"), F.sum("size_bytes"), F.max("size_bytes")
        ).collect()[0]
        return cls(*(stat or 0 for stat in stats))


def repartition_if_skewed(df: DataFrame, sizes: FileSizes) -> DataFrame:
    """Rebalance records across partitions if a large unsplittable file would cause skew."""
    bytes_per_core = sizes.total / df.sparkSession.sparkContext.defaultParallelism
    skew_threshold = min(max(bytes_per_core, MIN_STRAGGLER_BYTES), LARGEST_TASK_BYTES)
    return df.hint("rebalance") if sizes.largest > skew_threshold else df


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated lines on LF."""
    stripped = left(line.cast("binary"), octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or all whitespace. Spark's readers also skip such lines."""
    return (line < "!") & ~line.rlike(r"\S")
