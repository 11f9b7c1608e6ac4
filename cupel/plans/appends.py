"""Idempotent appends to raw tables: overlapping, repeated and replayed loads add no duplicates.

The target table is the only state. There is no separate log that could be out of sync after a
crash, and batch and streaming loads can alternate on the same table.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from cupel.frames import cached, materialize
from cupel.functions.lineage import FILE_PATH, INGEST_DATE, RECORD_HASH
from cupel.operators.dedupe import (
    missing_copies,
    deduplicate_records,
    prefilter_history_keys,
)
from cupel.sources import tables
from cupel.sources.landing import FileSet, join_file_metadata
from cupel.sources.records import FileSizes
from cupel.sources.settings import FORMATS
from cupel.sources.tables import BucketSpec, TableSpec

log = logging.getLogger(__name__)

# Loads below this many bytes per core are repartitioned before writing to avoid small files.
WRITING_TASK_BYTES = 4 * 2**20


def append_new_records(
    records: DataFrame,
    table: str,
    spec: TableSpec = tables.DEFAULT_TABLE_SPEC,
    overwrite: bool = False,
) -> int:
    """Append the distinct records not already in the table and return the number written.

    The table is bucketed by record hash, so only the incoming batch is shuffled, whatever its
    size. The existing hashes are scanned without a shuffle.
    """
    spark = records.sparkSession
    deduped_df = deduplicate_records(records)
    existing_df = None if overwrite else tables.read_if_exists(spark, table)
    if existing_df is None:
        default_buckets = BucketSpec(
            RECORD_HASH, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        spec = replace(spec, buckets=spec.buckets or default_buckets)
        return _write_and_count(
            tables.replace, _repartition_for_write(deduped_df, spec), table, spec
        )
    spec = tables.get_table_spec(spark, table)
    with cached(deduped_df):
        existing_hashes = prefilter_history_keys(existing_df, deduped_df, [RECORD_HASH])
        new_df = _repartition_for_write(deduped_df, spec).join(
            existing_hashes, RECORD_HASH, "left_anti"
        )
        return _write_and_count(tables.append, new_df, table, spec)


def append_file_records(
    records: DataFrame,
    files: FileSet,
    table: str,
    spec: TableSpec = tables.DEFAULT_TABLE_SPEC,
    overwrite: bool = False,
    whole_files: bool = False,
) -> int:
    """Append records idempotently, preserving duplicates within each source file.

    If the table already has rows from one of ``files``, after a replay or a partial write, only
    the missing copies are appended. Returns the number of rows written. ``whole_files`` means the
    records still have the partitioning of the file scan and are not a filtered subset.
    """

    def prepare_for_write(target_spec: TableSpec) -> DataFrame:
        return (
            records
            if whole_files and _can_write_without_shuffle(files, target_spec)
            else _repartition_for_write(records, spec)
        )

    existing_df = (
        None if overwrite else tables.read_if_exists(records.sparkSession, table)
    )
    if existing_df is None:
        return _write_and_count(tables.replace, prepare_for_write(spec), table, spec)
    paths = files.listing().select(col("rel_path").alias(FILE_PATH))
    with cached(paths):
        loaded_df = join_file_metadata(
            existing_df, paths, paths.count(), "left_semi", FILE_PATH
        )
        if loaded_df.isEmpty():
            new_df = prepare_for_write(
                tables.get_table_spec(records.sparkSession, table)
            )
        else:
            new_df = _repartition_for_write(
                _find_missing_records(
                    records, loaded_df.select(FILE_PATH, RECORD_HASH)
                ),
                spec,
            )
        return _write_and_count(tables.append, new_df, table, spec)


def _can_write_without_shuffle(files: FileSet, spec: TableSpec) -> bool:
    """Return whether a load targets one table partition and is large enough to skip the shuffle."""
    if spec.buckets or set(spec.partition_by) - {INGEST_DATE}:
        return False
    parallelism = files.spark.sparkContext.defaultParallelism
    data_files = files.listing().filter(col("ext").isin(*FORMATS))
    return FileSizes.of(data_files).total >= parallelism * WRITING_TASK_BYTES


def _find_missing_records(records: DataFrame, loaded_hashes: DataFrame) -> DataFrame:
    """Find missing records, comparing hashes first to shuffle only incompletely loaded files."""
    missing_hashes = records.select(loaded_hashes.columns).exceptAll(loaded_hashes)
    incomplete_files = materialize(missing_hashes.select(FILE_PATH).distinct())
    if not (file_count := incomplete_files.count()):
        return records.limit(0)
    return missing_copies(
        join_file_metadata(
            records, incomplete_files, file_count, "left_semi", FILE_PATH
        ),
        join_file_metadata(
            loaded_hashes, incomplete_files, file_count, "left_semi", FILE_PATH
        ),
    )


def _repartition_for_write(rows: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.buckets:
        return rows.repartition(spec.buckets.count, spec.buckets.column)
    return tables.rebalance_for_write(rows, spec.partition_by)


def _write_and_count(
    write_fn: Callable[..., None], rows: DataFrame, table: str, spec: TableSpec
) -> int:
    """Write the rows and count them in the write stage, where retried tasks count only once."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")), table, spec)
    rows_written = observation.get.get("rows", 0)
    log.info("%s: wrote %d rows", table, rows_written)
    return rows_written
