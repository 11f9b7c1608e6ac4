"""Discover the files of a landing folder and route them to tables.

The listing is a DataFrame with one row per file, so everything about it is ordinary Spark work.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    substr,
    substring_index,
    unix_micros,
    url_decode,
    when,
)

from cupel import storage
from cupel.errors import PreflightError
from cupel.frames import join_group_aggregates, materialize, union_all
from cupel.functions import names
from cupel.session import apply_defaults, run_in_parallel
from cupel.sources.settings import FORMATS

COLLISION_SEPARATOR = "__"
# Maximum file count for broadcasting per-file metadata, such as headers.
BROADCAST_FILES = 250_000
# Maximum number of files to load by explicit path instead of listing their folders again.
NAMED_FILES = 5000
# Maximum number of top-level files and folders for listing a root in parallel.
MAX_SEPARATE_LISTINGS = 64

# Hadoop's local file system looks for a checksum file, which fails if the name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileSelection(NamedTuple):
    """A ``listing`` of selected files, with path and time bounds that prune most other files."""

    listing: DataFrame
    count: int
    formats: list[str]
    first_path: str
    last_path: str
    earliest_micros: int


class Manifest(NamedTuple):
    """A materialized ``listing`` and its source scans (``walks``), one per top-level entry."""

    listing: DataFrame
    walks: Mapping[str, DataFrame]


@dataclass(frozen=True)
class FileSet:
    """A subset of the files under a landing root, defined by glob patterns.

    ``root`` is fully qualified. ``patterns`` match files or folders to search recursively, and file
    stems must match ``stem_pattern``. If set, ``chosen`` restricts the set to the selected files,
    and ``snapshot`` supplies listings and contents in place of the folder's current state.
    Spark plans every snapshot scan file by file, so names and sizes are read from ``manifest``
    when available.
    """

    spark: SparkSession
    root: str
    patterns: tuple[str, ...]
    stem_pattern: str = "*"
    chosen: FileSelection | None = None
    snapshot: DataFrame | None = None
    manifest: Manifest | None = None

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Create a set of all files under ``root``, which must be an accessible folder."""
        if not storage.is_dir(spark, root):
            raise PreflightError(f"the landing folder {root} does not exist")
        apply_defaults(spark)
        root = storage.qualify(spark, root)
        return cls(spark, root, (names.glob_literal(root),))

    def at(self, relative_paths: Iterable[str]) -> Self:
        """Return a file set for the given files and folders."""
        paths = list(relative_paths)
        manifest = self.manifest
        patterns = (names.glob_literal(f"{self.root}/{path}") for path in paths)
        files = FileSet(self.spark, self.root, tuple(patterns))
        if not (manifest and paths and all(path in manifest.walks for path in paths)):
            return files
        listing_df = manifest.listing.filter(
            names.top_level_entry(col("rel_path")).isin(paths)
        )
        return files._with_manifest(
            listing_df, {path: manifest.walks[path] for path in paths}
        )

    def with_stems(self, stems: Iterable[str]) -> Self:
        """Restrict the set to files with one of the given stems, at any depth."""
        alternatives = ",".join(map(names.glob_literal, stems))
        return FileSet(self.spark, self.root, self.patterns, f"{{{alternatives}}}")

    def only(self, listing_df: DataFrame) -> Self:
        """Restrict the set to a listing of any size, without collecting it to the driver."""
        bounds_df = listing_df.agg(
            F.count("*"),
            sort_array(collect_set("ext")),
            F.min("rel_path"),
            F.max("rel_path"),
            F.min(unix_micros("landed_at")),
        )
        return replace(self, chosen=FileSelection(listing_df, *bounds_df.collect()[0]))

    def listed(self) -> Self:
        """Snapshot the current files so that multiple steps can reuse one recursive listing."""
        return replace(self, snapshot=self._binary_files())

    def listed_by_entry(self) -> Self:
        """Snapshot each top-level entry of the root so that :meth:`at` can reuse its listing.

        Returns the set unchanged if there are too many entries or any cannot be loaded by path.
        """

        def scan_entry(entry: str) -> DataFrame:
            return self.at([entry])._binary_files().select("*", "_metadata")

        if storage.count_names(self.spark, self.root) > MAX_SEPARATE_LISTINGS:
            return self
        entries = list(
            filter(_is_visible_name, storage.list_names(self.spark, self.root))
        )
        if not entries or any(":" in entry for entry in entries):
            return self
        try:
            scans = dict(
                zip(
                    entries,
                    run_in_parallel(self.spark, scan_entry, entries),
                    strict=True,
                )
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self
        listing_df = replace(self, snapshot=union_all(scans.values())).listing()
        return self._with_manifest(materialize(listing_df.hint("rebalance")), scans)

    def _with_manifest(
        self, listing_df: DataFrame, scans: Mapping[str, DataFrame]
    ) -> Self:
        return replace(
            self,
            snapshot=union_all(scans.values()),
            manifest=Manifest(listing_df, scans),
        )

    def name_filter(self, formats: Sequence[str]) -> str:
        extensions = ",".join(map(names.any_case_glob, formats))
        return f"{self.stem_pattern}.{{{extensions}}}"

    def relative(self, path: Column) -> Column:
        """Strip the root prefix from a fully qualified ``path``."""
        return substr(path, lit(len(self.root) + 2))

    def scan(self, reader: DataFrameReader, file_format: str) -> DataFrame:
        """Load the visible files of one format with ``reader`` and add each file's ``uri``.

        Files outside the selection's bounds are not opened. Use :meth:`keep_chosen` to drop rows
        from any remaining unselected files.
        """
        df = reader.options(**_NO_CHECKSUM_OPTIONS).load(
            list(self.patterns),
            recursiveFileLookup=True,
            pathGlobFilter=self.name_filter([file_format]),
        )
        return self._within_bounds(df)

    def contents(self, file_format: str) -> DataFrame:
        """Return ``uri``, ``size_bytes`` and ``content`` for each file that :meth:`scan` reads."""
        has_format = col("_metadata.file_path").rlike(rf"(?i)\.{file_format}\z")
        files_df = self._within_bounds(self._binary_files().filter(has_format))
        return files_df.select(
            "uri", col("_metadata.file_size").alias("size_bytes"), "content"
        )

    def sizes(self, file_format: str) -> DataFrame:
        """Return ``rel_path`` and ``size_bytes`` for a superset of the non-empty files scanned."""
        path = col("rel_path")
        if self.manifest:
            in_bounds = self._is_in_bounds(path, col("landed_at"))
            files_df = self.manifest.listing.filter(
                (col("ext") == file_format) & in_bounds
            )
        else:
            files_df = self.contents(file_format).withColumn(
                "rel_path", self.path_at(col("uri"))
            )
        return files_df.select(path, "size_bytes")

    def around(self, files_df: DataFrame) -> Self:
        """Return a set covering the given :meth:`sizes` rows.

        Small sets use explicit paths to speed up listing.
        """
        path_rows = files_df.select("rel_path").take(NAMED_FILES + 1)
        paths = tuple(f"{self.root}/{path}" for (path,) in path_rows)
        # Hadoop cannot expand a glob containing a colon, so only use paths that need no escaping.
        all_literal = all(names.glob_literal(path) == path for path in paths)
        return (
            replace(self, patterns=paths)
            if all_literal and len(paths) <= NAMED_FILES
            else self
        )

    def _within_bounds(self, df: DataFrame) -> DataFrame:
        uri = col("_metadata.file_path")
        # Spark already skips hidden names, except for some that start with '_'.
        underscore_only_in_root = (
            substring_index(uri, "/_", self.root.count("/_") + 1) == uri
        )
        predicate = ~uri.contains("/_") | underscore_only_in_root
        predicate &= self._is_in_bounds(
            self.path_at(uri), col("_metadata.file_modification_time")
        )
        return df.filter(predicate).withColumn("uri", uri)

    def _is_in_bounds(self, path: Column, landed_at: Column) -> Column:
        if not (selection := self.chosen):
            return lit(True)
        is_recent = unix_micros(landed_at) >= selection.earliest_micros
        return is_recent & path.between(selection.first_path, selection.last_path)

    def keep_chosen(self, df: DataFrame) -> DataFrame:
        """Filter scanned rows to those whose ``uri`` belongs to a selected file."""
        if not self.chosen:
            return df
        with_path_df = df.withColumn("rel_path", self.path_at(col("uri")))
        paths_df = self.chosen.listing.select("rel_path")
        selected_df = join_file_metadata(
            with_path_df, paths_df, self.chosen.count, "left_semi", "rel_path"
        )
        return selected_df.drop("rel_path")

    def path_at(self, uri: Column) -> Column:
        """Convert a scanned file's URI to a path relative to the root."""
        # The URI is percent-encoded, not form-encoded, so '+' must not be decoded as a space.
        decoded = url_decode(F.replace(uri, lit("+"), lit("%2B")))
        return self.relative(when(uri.contains("%"), decoded).otherwise(uri))

    def listing(self) -> DataFrame:
        """Return one row per visible, non-empty file, without opening any files."""
        if self.chosen:
            return self.chosen.listing
        if self.manifest:
            return self.manifest.listing
        return describe_files(
            self._binary_files().select(
                self.relative(col("path")).alias("rel_path"),
                col("length").alias("size_bytes"),
                col("modificationTime").alias("landed_at"),
            )
        )

    def _binary_files(self) -> DataFrame:
        if self.snapshot is not None:
            return self.snapshot
        reader = self.spark.read.format("binaryFile").options(**_NO_CHECKSUM_OPTIONS)
        if self.stem_pattern != "*":
            reader = reader.option("pathGlobFilter", self.name_filter(FORMATS))
        return reader.load(list(self.patterns), recursiveFileLookup=True)


def _is_visible_name(name: str) -> bool:
    """Check that a name is neither hidden nor marked by Hadoop as an in-progress copy."""
    return not (name.startswith(("_", ".")) or name.endswith("._COPYING_"))


def join_file_metadata(
    df: DataFrame, metadata_df: DataFrame, file_count: int, how: str, on: str = "uri"
) -> DataFrame:
    """Join ``df`` to ``metadata_df``, which has one row per file.

    Above the broadcast threshold this is a shuffle join, where AQE splits the skewed partitions of
    large files. AQE only does so if both sides are freshly shuffled, hence the repartition.
    """
    if file_count <= BROADCAST_FILES:
        return df.join(broadcast(metadata_df), on, how)
    return df.join(metadata_df.repartition(file_count // BROADCAST_FILES + 1), on, how)


def describe_files(files_df: DataFrame) -> DataFrame:
    """Drop hidden and empty files from a listing, and add name, extension and ``supported``."""
    path = col("rel_path")
    extension = names.extension(path)
    return files_df.filter(names.is_visible(path) & (col("size_bytes") > 0)).select(
        path,
        names.base_name(path).alias("file_name"),
        extension.alias("ext"),
        "size_bytes",
        extension.isin(*FORMATS).alias("supported"),
        "landed_at",
    )


def count_files(files_df: DataFrame) -> DataFrame:
    """Return a single row with the total and supported file counts of a listing."""
    return files_df.agg(
        F.count("*").alias("found"), count_if("supported").alias("supported")
    )


def route_files(files_df: DataFrame, naming: str = "folder") -> DataFrame:
    """Filter a listing to supported files and add ``source`` and ``table_name``."""
    source = names.source_name(col("rel_path"), naming)
    routing_cols = {"source": source, "table_name": names.table_name(source)}
    return files_df.filter("supported").withColumns(routing_cols)


def with_table_totals(routed_df: DataFrame) -> DataFrame:
    """Add the target table's ``file_count`` and primary ``format`` to each routed file.

    Uses a join because a window would move all of a table's files into a single partition.
    """
    primary_format = when(bool_or(col("ext") == "csv"), "csv").otherwise("json")
    totals_df = routed_df.groupBy("table_name").agg(
        F.count("*").alias("file_count"), primary_format.alias("format")
    )
    return join_group_aggregates(routed_df, totals_df, ["table_name"])


def summarize_sources(routed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per source with its sanitized ``base_name``, file count and first arrival."""
    return routed_df.groupBy("source", col("table_name").alias("base_name")).agg(
        F.count("*").alias("file_count"),
        F.min("landed_at").alias("first_landed"),
        *extra_aggs,
    )


def separate_collisions(
    sources_df: DataFrame, assigned_df: DataFrame | None = None
) -> DataFrame:
    """Assign each source a unique ``table_name``, or null if its sanitized name is empty.

    The earliest source keeps the base name and the nth gets the suffix ``__n``, where n is its
    ordinal (``turn``). Sanitized names never contain a double underscore. Ordinals in
    ``assigned_df`` are never changed or reused, even if the source's files no longer exist.
    """
    name, ordinal = col("base_name"), col("turn")
    if assigned_df is None:
        sources_df = sources_df.withColumn("turn", lit(None).cast("int"))
    else:
        sources_df = sources_df.join(
            assigned_df.select("source", name, ordinal), ["source", "base_name"], "full"
        )
    name_window = Window.partitionBy(name)
    arrival_rank = row_number().over(
        name_window.orderBy(ordinal.isNotNull(), "first_landed", "source")
    )
    next_ordinal = coalesce(F.max(ordinal).over(name_window), lit(0)) + arrival_rank
    unique_name = when(ordinal == 1, name).otherwise(
        concat_ws(COLLISION_SEPARATOR, name, ordinal)
    )
    return (
        sources_df.withColumn("turn", coalesce(ordinal, next_ordinal))
        .filter(col("file_count").isNotNull())
        .withColumn("table_name", when(name != "", unique_name))
    )


def apply_table_limit(sources_df: DataFrame, max_tables: int) -> DataFrame:
    """Add a ``status``: OK for the first ``max_tables`` tables by arrival, otherwise OVER_CAP.

    Sources without a table name get ERROR and do not count toward the limit.
    """
    name = nullif("table_name", lit(""))
    accepted_df = (
        sources_df.filter(name.isNotNull())
        .groupBy("table_name")
        .agg(F.min(struct("first_landed", "source")).alias("arrival"))
        .orderBy("arrival")
        .limit(max_tables)
        .select("table_name", lit("OK").alias("status"))
    )
    rejected_status = when(name.isNull(), "ERROR").otherwise("OVER_CAP")
    return sources_df.join(accepted_df, "table_name", "left").withColumn(
        "status", coalesce("status", rejected_status)
    )
