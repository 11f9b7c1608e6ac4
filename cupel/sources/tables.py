"""Parquet tables in the session catalog, replaced with a blue-green swap.

A replacement is written to a new directory as the staging table ``<table>__next``. Once the write
completes, the current table is renamed to ``<table>__previous`` and the staging table takes its
name. A failed job therefore leaves the table unchanged, a job may read the table that it
replaces, and no file is ever moved or deleted. Each table supports one writer at a time.

Table names are unquoted ``schema.table`` strings throughout.
"""

import dataclasses
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel import storage
from cupel.errors import PreflightError
from cupel.functions.columns import column, quoted, sql_string_literal
from cupel.session import unique_suffix
from cupel.sources.schemas import widen_schema

NEXT_SUFFIX = "__next"
PREVIOUS_SUFFIX = "__previous"
ORIGINAL_SUFFIX = "__original"
QUARANTINE_SUFFIX = "__quarantine"
LEDGER_SUFFIX = "__ledger"
FEED_SUFFIX = "__feed"
DISPLACED_SUFFIX = "__displaced"
LOG_SUFFIX = "__log"
_AUXILIARY_SUFFIXES = (
    NEXT_SUFFIX,
    PREVIOUS_SUFFIX,
    ORIGINAL_SUFFIX,
    QUARANTINE_SUFFIX,
    LEDGER_SUFFIX,
    FEED_SUFFIX,
    DISPLACED_SUFFIX,
    LOG_SUFFIX,
)

# Table property that identifies a generation, which lasts from creation to the next overwrite.
GENERATION_PROPERTY = "cupel.generation"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Partition = tuple[str | None, ...]


class BucketSpec(NamedTuple):
    """Bucketing settings that let a join on ``column`` read the table without a shuffle."""

    column: str
    count: int


@dataclass(frozen=True)
class TableSpec:
    """A table's storage layout and metadata, excluding its name and schema."""

    partition_by: Sequence[str] = ()
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    rows_per_file: int | None = None
    buckets: BucketSpec | None = None


DEFAULT_TABLE_SPEC = TableSpec()


def quote_qualified_name(name: str) -> str:
    """Quote a dotted name for SQL. Names derived from files may be all digits or keywords."""
    return ".".join(map(quoted, name.split(".")))


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(schema)}{location_clause}"
    )


def get_schema_location(spark: SparkSession, schema: str) -> str:
    return spark.catalog.getDatabase(quote_qualified_name(schema)).locationUri


def list_tables(spark: SparkSession, schema: str) -> list[str]:
    """List the tables in a schema, excluding temporary views and auxiliary tables."""
    table_rows = spark.sql(f"SHOW TABLES IN {quote_qualified_name(schema)}").collect()
    names = {row.tableName for row in table_rows if not row.isTemporary}
    pending_swaps = {name.removesuffix(NEXT_SUFFIX) for name in names} - names
    names.update(name for name in pending_swaps if exists(spark, f"{schema}.{name}"))
    return sorted(name for name in names if not name.endswith(_AUXILIARY_SUFFIXES))


def register(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet files as an external table, without copying them."""
    location = sql_string_literal(storage.qualify(spark, path))
    spark.sql(
        f"CREATE TABLE {quote_qualified_name(table)} USING parquet LOCATION {location}"
    )


def exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table exists, first completing any swap interrupted between renames."""
    if _exists_in_catalog(spark, table):
        return True
    if _exists_in_catalog(spark, table + NEXT_SUFFIX) and _exists_in_catalog(
        spark, table + PREVIOUS_SUFFIX
    ):
        _finish_swap(spark, table)
    return _exists_in_catalog(spark, table)


def read(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the table, so writes from other sessions and streams are visible."""
    exists(spark, table)
    spark.catalog.refreshTable(quote_qualified_name(table))
    return spark.table(quote_qualified_name(table))


def read_if_exists(spark: SparkSession, table: str) -> DataFrame | None:
    return read(spark, table) if exists(spark, table) else None


def read_previous(spark: SparkSession, table: str) -> DataFrame | None:
    """Read the table's previous version, or return None if it has never been replaced."""
    return read_if_exists(spark, table + PREVIOUS_SUFFIX)


def get_table_spec(spark: SparkSession, table: str) -> TableSpec:
    entry = _catalog_entry(spark, table)
    properties = {
        k: v for k, v in entry.get("table_properties", {}).items() if k != "comment"
    }
    partition_by = tuple(entry.get("partition_columns", ()))
    num_buckets = entry.get("num_buckets")
    buckets = (
        BucketSpec(*entry["bucket_columns"][:1], num_buckets) if num_buckets else None
    )
    return TableSpec(partition_by, entry.get("comment"), properties, buckets=buckets)


def count_rows(spark: SparkSession, table: str) -> int:
    """Count rows using only the Parquet footers. Return 0 if the table does not exist."""
    return read(spark, table).count() if exists(spark, table) else 0


def count_files(spark: SparkSession, table: str) -> int | None:
    """Count the files that contain the table's rows. Return None for a view."""
    if _catalog_entry(spark, table)["type"] == "VIEW":
        return None
    return read(spark, table).select("_metadata.file_path").distinct().count()


def partitions(spark: SparkSession, table: str) -> list[Partition]:
    rows = spark.sql(f"SHOW PARTITIONS {quote_qualified_name(table)}").collect()
    return [
        _parse_partition_path(row.partition, row.partition.count("/") + 1)
        for row in rows
    ]


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows before a write, coalescing small partitions and splitting skewed ones."""
    return rows.hint("rebalance", *map(column, partition_by))


def replace(
    rows: DataFrame,
    table: str,
    spec: TableSpec = DEFAULT_TABLE_SPEC,
    accept: Callable[[DataFrame], None] | None = None,
) -> None:
    """Create the table, or replace its data and schema.

    ``accept`` validates the staged data before it is published, and may raise to reject it.
    """
    spark = rows.sparkSession
    staging_table = _write_staging_table(rows, table, spec)
    if accept:
        try:
            accept(spark.table(quote_qualified_name(staging_table)))
        except Exception:
            _drop_catalog_entry(spark, staging_table)
            raise
    _swap(spark, table)


def replace_view(spark: SparkSession, view: str, query: str, comment: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} COMMENT {sql_string_literal(comment)} AS {query}"
    )


def append(rows: DataFrame, table: str, spec: TableSpec = DEFAULT_TABLE_SPEC) -> None:
    """Append rows by column name, creating the table from ``spec`` if it does not exist.

    The schema evolves to include new columns and nested fields. Existing rows are not rewritten
    and return null for the new fields.
    """
    spark = rows.sparkSession
    if not exists(spark, table):
        replace(rows, table, spec)
        return
    rows.to(_evolve_schema(spark, table, rows.schema)).write.insertInto(
        quote_qualified_name(table)
    )


def append_once(
    rows: DataFrame,
    table: str,
    label_column: str,
    label: str | int,
    comment: str | None = None,
    split_by: str | None = None,
) -> bool:
    """Atomically append rows as the partition ``label``. Return False if it already exists.

    ``split_by`` names an optional second-level partition column.
    """
    spark = rows.sparkSession
    labelled_df = rows.withColumn(label_column, lit(label))
    spec = TableSpec([label_column, *filter(None, [split_by])], comment)
    if not exists(spark, table):
        _create_external_table(
            spark, table, labelled_df.schema, spec, _new_version_dir(spark, table)
        )
    partition_clause = (
        f"PARTITION ({quoted(label_column)} = {sql_string_literal(str(label))})"
    )
    if spark.sql(
        f"SHOW PARTITIONS {quote_qualified_name(table)} {partition_clause}"
    ).collect():
        return False
    partition_dirs = [f"{_new_version_dir(spark, table)}/{label_column}={label}"]
    aligned_df = labelled_df.to(_evolve_schema(spark, table, labelled_df.schema)).drop(
        label_column
    )
    aligned_df.write.parquet(partition_dirs[0], partitionBy=split_by)
    if split_by:
        names = storage.list_names(spark, partition_dirs[0])
        partition_dirs = [
            f"{partition_dirs[0]}/{name}"
            for name in names
            if name.startswith(f"{split_by}=")
        ]
    _add_partitions(spark, table, spec, partition_dirs)
    return True


def replace_partitions(
    rows: DataFrame,
    table: str,
    emptied: Collection[Partition] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions present in ``rows`` in one swap. Other partitions keep their files.

    Partitions whose leading values are in ``emptied`` are cleared even if ``rows`` has no data
    for them. ``properties`` are set in the same swap.
    """
    spark = rows.sparkSession
    # Skip the refresh: it would invalidate whatever the caller has cached from this table.
    existing_df = spark.table(quote_qualified_name(table))
    spec = get_table_spec(spark, table)
    spec = dataclasses.replace(
        spec, properties={**spec.properties, **(properties or {})}
    )
    staging_table = _write_staging_table(
        rows.to(widen_schema(existing_df.schema, rows.schema)), table, spec
    )
    replaced = {*emptied, *partitions(spark, staging_table)}
    depth = len(spec.partition_by)
    unchanged_dirs = [
        folder
        for folder in storage.list_partition_locations(
            spark, quote_qualified_name(table)
        )
        if replaced.isdisjoint(
            _parse_partition_path(folder, depth)[: i + 1] for i in range(depth)
        )
    ]
    _add_partitions(spark, staging_table, spec, unchanged_dirs)
    _swap(spark, table)


def roll_back(spark: SparkSession, table: str) -> None:
    """Swap the table with its previous version."""
    if not _exists_in_catalog(spark, table + PREVIOUS_SUFFIX):
        raise PreflightError(f"{table} has no previous version")
    _rename(spark, table + PREVIOUS_SUFFIX, _release_staging_name(spark, table))
    _swap(spark, table)


def list_unused_version_dirs(spark: SparkSession, table: str) -> list[str]:
    """List the version directories that neither the table nor its previous version references.

    They are safe to delete while no job is writing to the table.
    """
    versions_dir = _versions_dir(spark, table)
    locations = []
    for version in (table, table + PREVIOUS_SUFFIX):
        if exists(spark, version) or version == table:
            locations.append(_catalog_entry(spark, version)["location"])
            if get_table_spec(spark, version).partition_by:
                locations += storage.list_partition_locations(
                    spark, quote_qualified_name(version)
                )
    versions_segment = versions_dir.rpartition("/")[2] + "/"
    used = {
        location.rpartition(versions_segment)[2].partition("/")[0]
        for location in locations
    }
    return [
        f"{versions_dir}/{name}"
        for name in storage.list_names(spark, versions_dir)
        if name not in used
    ]


def _exists_in_catalog(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(quote_qualified_name(table))


def _drop_catalog_entry(spark: SparkSession, table: str) -> None:
    """Drop a table created by this module. These tables are external, so their files remain."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_qualified_name(table)}")


def _catalog_entry(spark: SparkSession, table: str) -> dict:
    metadata_df = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_qualified_name(table)} AS JSON"
    )
    return json.loads(metadata_df.collect()[0][0])


def _versions_dir(spark: SparkSession, table: str) -> str:
    schema, _, name = table.rpartition(".")
    schema_location = get_schema_location(
        spark, schema or spark.catalog.currentDatabase()
    )
    return f"{schema_location}/{name.lower()}.versions"


def _new_version_dir(spark: SparkSession, table: str) -> str:
    return f"{_versions_dir(spark, table)}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{unique_suffix()}"


def _write_staging_table(rows: DataFrame, table: str, spec: TableSpec) -> str:
    spark = rows.sparkSession
    staging_table = _release_staging_name(spark, table)
    writer = rows.write
    if spec.buckets:
        writer = writer.bucketBy(spec.buckets.count, spec.buckets.column)
    writer.saveAsTable(
        quote_qualified_name(staging_table),
        format="parquet",
        partitionBy=list(spec.partition_by) or None,
        path=_new_version_dir(spark, table),
        **({"maxRecordsPerFile": spec.rows_per_file} if spec.rows_per_file else {}),
    )
    _set_table_properties(spark, staging_table, spec)
    return staging_table


def _release_staging_name(spark: SparkSession, table: str) -> str:
    staging_table = table + NEXT_SUFFIX
    if _exists_in_catalog(spark, staging_table):
        exists(spark, table)
        _drop_catalog_entry(spark, staging_table)
    return staging_table


def _set_table_properties(spark: SparkSession, table: str, spec: TableSpec) -> None:
    properties = {
        **spec.properties,
        **({"comment": spec.comment} if spec.comment else {}),
    }
    if properties:
        assignments = ", ".join(
            f"{sql_string_literal(k)} = {sql_string_literal(v)}"
            for k, v in properties.items()
        )
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table)} SET TBLPROPERTIES ({assignments})"
        )


def _create_external_table(
    spark: SparkSession, table: str, schema: StructType, spec: TableSpec, location: str
) -> None:
    clauses = [
        f"CREATE TABLE {quote_qualified_name(table)} ({schema.toNullable().toDDL()}) USING parquet"
    ]
    if spec.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, spec.partition_by))})")
    if buckets := spec.buckets:
        clauses.append(
            f"CLUSTERED BY ({quoted(buckets.column)}) INTO {buckets.count} BUCKETS"
        )
    spark.sql(" ".join([*clauses, f"LOCATION {sql_string_literal(location)}"]))
    _set_table_properties(spark, table, spec)


def _evolve_schema(spark: SparkSession, table: str, incoming: StructType) -> StructType:
    """Add any missing columns and nested fields to the table, and return its schema."""
    current_schema = read(spark, table).schema
    merged_schema = widen_schema(current_schema, incoming)
    if merged_schema.fields[: len(current_schema)] != current_schema.fields:
        _recreate_with_schema(spark, table, merged_schema)
    elif new_columns := StructType(merged_schema.fields[len(current_schema) :]):
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table)} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
        )
    return spark.table(quote_qualified_name(table)).schema


def _recreate_with_schema(spark: SparkSession, table: str, schema: StructType) -> None:
    """Re-register the same files with a wider schema, as ALTER TABLE cannot add nested fields."""
    spec = get_table_spec(spark, table)
    staging_table = _release_staging_name(spark, table)
    _create_external_table(
        spark, staging_table, schema, spec, _catalog_entry(spark, table)["location"]
    )
    if spec.partition_by:
        _add_partitions(
            spark,
            staging_table,
            spec,
            storage.list_partition_locations(spark, quote_qualified_name(table)),
        )
    _swap(spark, table)


def _parse_partition_path(folder: str, depth: int) -> Partition:
    """The values in a path that ends like ``channel=Internet/yyyymm=202401``."""
    values = (
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[-depth:]
    )
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def _add_partitions(
    spark: SparkSession, table: str, spec: TableSpec, folders: list[str]
) -> None:
    clauses = []
    for folder in folders:
        partition = _parse_partition_path(folder, len(spec.partition_by))
        partition_spec = ", ".join(
            f"{quoted(name)} = {'NULL' if value is None else sql_string_literal(value)}"
            for name, value in zip(spec.partition_by, partition, strict=True)
        )
        clauses.append(
            f"PARTITION ({partition_spec}) LOCATION {sql_string_literal(folder)}"
        )
    if clauses:
        spark.sql(f"ALTER TABLE {quote_qualified_name(table)} ADD {' '.join(clauses)}")


def _swap(spark: SparkSession, table: str) -> None:
    previous = table + PREVIOUS_SUFFIX
    if _exists_in_catalog(spark, table):
        if _exists_in_catalog(spark, previous):
            _drop_or_archive_table(spark, previous, table + ORIGINAL_SUFFIX)
        _rename(spark, table, previous)
    _finish_swap(spark, table)


def _drop_or_archive_table(spark: SparkSession, previous: str, refuge: str) -> None:
    """Drop ``previous`` if it is an external table, otherwise rename it to ``refuge``.

    A managed table created outside this module would lose its files if dropped.
    """
    if _catalog_entry(spark, previous)["type"] == "EXTERNAL":
        _drop_catalog_entry(spark, previous)
    else:
        _rename(spark, previous, refuge)


def _finish_swap(spark: SparkSession, table: str) -> None:
    try:
        _rename(spark, table + NEXT_SUFFIX, table)
    except AnalysisException:
        # A concurrent reader may have completed the swap between the two renames.
        if not _exists_in_catalog(spark, table):
            raise


def _rename(spark: SparkSession, old: str, new: str) -> None:
    without_catalog = ".".join(new.split(".")[-2:])
    spark.sql(
        f"ALTER TABLE {quote_qualified_name(old)} RENAME TO {quote_qualified_name(without_catalog)}"
    )
