"""Load a set of files into one bronze table. Shared by batch and streaming ingestion."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha1, when
from pyspark.sql.types import StructType

from cupel.errors import LoadError
from cupel.frames import cached, union_all
from cupel.functions import lineage, names
from cupel.functions.columns import (
    any_of,
    with_pushdown_barrier,
    null_safe_isin,
    utc_time,
)
from cupel.plans import appends, feeds, history
from cupel.plans.discovery import IngestJob, TablePlan
from cupel.session import unique_suffix
from cupel.sources import records, tables
from cupel.sources.csv_files import CsvReader
from cupel.sources.json_files import JsonReader
from cupel.sources.landing import FileSet
from cupel.sources.records import RecordReader
from cupel.sources.schemas import widen_schema
from cupel.sources.settings import TableSettings
from cupel.sources.tables import GENERATION_PROPERTY, BucketSpec, TableSpec

_READERS = {"csv": CsvReader, "json": JsonReader}
_WORKING_COLUMNS = (
    records.ORIGINAL_VALUES,
    records.RAW_RECORD,
    records.IS_LINE,
    records.PARSE_ERROR,
)


def quarantine_table_name(table: str) -> str:
    return table + tables.QUARANTINE_SUFFIX


@contextmanager
def open_readers(
    files: FileSet, formats: Sequence[str], settings: TableSettings
) -> Iterator[list[RecordReader]]:
    with ExitStack() as stack:
        yield [stack.enter_context(_READERS[name](files, settings)) for name in formats]


def resolve_payload_schema(
    readers: Sequence[RecordReader],
    settings: TableSettings,
    existing_schema: StructType | None = None,
) -> StructType:
    """Return the explicit schema if set, or the existing schema merged with the inferred fields.

    Fields that are unnamed or collide with a lineage column are left out and kept as rescued data.
    """
    declared_schema = settings.declared()
    if settings.schema:
        return declared_schema
    schema = existing_schema or StructType()
    for reader in readers:
        inferred_schema = reader.discover(
            {field.name.lower() for field in [*schema, *declared_schema]}
        )
        hinted_fields = [
            field
            for field in declared_schema
            if field.name.lower() in inferred_schema.fieldNames()
        ]
        schema = widen_schema(
            widen_schema(schema, StructType(hinted_fields)), inferred_schema
        )
    return StructType(
        [f for f in schema if f.name and not lineage.is_metadata_column(f.name)]
    )


def with_lineage(
    parsed_df: DataFrame, identity_cols: Sequence[str], load_time: datetime | None
) -> DataFrame:
    """Add the file name, ingestion timestamp and date, and record hash to parsed records."""
    if identity_cols:
        available_cols = {name.lower() for name in parsed_df.columns}
        record_hash = lineage.record_hash(
            parsed_df, [n for n in identity_cols if n.lower() in available_cols]
        )
    else:
        record_hash = sha1(array_join(records.ORIGINAL_VALUES, ""))
    ingest_time = utc_time(load_time)
    return parsed_df.select(
        "*",
        names.base_name(col(lineage.FILE_PATH)).alias(lineage.FILE_NAME),
        ingest_time.alias(lineage.INGEST_TIME),
        with_pushdown_barrier(record_hash).alias(lineage.RECORD_HASH),
        ingest_time.cast("date").alias(lineage.INGEST_DATE),
    )


def _fail_if_malformed(parsed_df: DataFrame) -> None:
    errors_df = parsed_df.select(
        lineage.FILE_PATH,
        with_pushdown_barrier(col(records.PARSE_ERROR)).alias("fault"),
    )
    for path, parse_error in errors_df.filter("fault IS NOT NULL").take(1):
        raise LoadError(
            f"mode is FAILFAST, and {path} has a malformed record: {parse_error}"
        )


class TableLoader:
    """Loads one bronze table during a single ingest run.

    In overwrite mode, the run's first load replaces the table and starts a new generation; later
    loads append. Checkpoints are scoped to a generation, so they never need to be deleted.
    """

    def __init__(self, spark: SparkSession, job: IngestJob, plan: TablePlan):
        if not names.is_valid_table_name(plan.name):
            raise ValueError(
                f"{plan.name!r} is not a valid table name; use only a-z, 0-9 and _"
            )
        self.job = job
        self.plan = plan
        self.generation = unique_suffix()
        self._spark = spark
        self._overwrite = job.overwrite
        self._backlog_schema = StructType()
        self._rows_written = 0
        self._feed_version = None
        self._operation = history.OVERWRITTEN if job.overwrite else history.APPENDED
        if not tables.exists(spark, plan.full_name):
            self._operation = history.CREATED
        self._has_table = self._operation == history.APPENDED
        if self._has_table:
            self.generation = tables.get_table_spec(
                spark, plan.full_name
            ).properties.get(GENERATION_PROPERTY, "0")

    def look_ahead(self, files: FileSet, formats: Sequence[str]) -> None:
        """Validate the full backlog and infer its schema, so micro-batches match a single load."""
        with self._typed(files, formats) as (schema, _):
            self._backlog_schema = schema

    def load(self, files: FileSet, formats: Sequence[str]) -> None:
        """Parse ``files``, add lineage columns and write the new records."""
        settings = self.plan.settings
        files = files.listed()
        with self._typed(files, formats) as (_, parsed_df):
            records_df = with_lineage(parsed_df, settings.identity, self.job.load_time)
            if settings.quarantine:
                self._store_and_quarantine(records_df, files)
            else:
                self._store(records_df, files)
        self._overwrite, self._has_table = False, True
        self._update_feed()

    def finish(self) -> dict[str, Any]:
        """Return the run's metrics. With no input, a new or overwritten table is written empty."""
        if not self._has_table:
            self.load(self.plan.files.at([]), self.plan.formats[:1])
        if self._feed_version is None:
            # An earlier run may have stopped between writing rows and updating the change feed.
            self._update_feed()
        return {
            "operation": self._operation,
            "rows_written": self._rows_written,
            "table_rows": tables.count_rows(self._spark, self.plan.full_name),
            "feed_version": self._feed_version,
        }

    @contextmanager
    def _typed(
        self, files: FileSet, formats: Sequence[str]
    ) -> Iterator[tuple[StructType, DataFrame]]:
        settings = self.plan.settings
        known_schema = self._backlog_schema
        if self._has_table:
            known_schema = widen_schema(
                tables.read(self._spark, self.plan.full_name).schema, known_schema
            )
        with open_readers(files, formats, settings) as readers:
            schema = resolve_payload_schema(readers, settings, known_schema)
            parsed_df = union_all(reader.typed(schema) for reader in readers)
            if settings.parse_mode == "FAILFAST":
                _fail_if_malformed(parsed_df)
            yield schema, parsed_df

    def _update_feed(self) -> None:
        if self.job.change_feeds:
            version = feeds.capture_raw_table_changes(self._spark, self.plan.full_name)
            self._feed_version = self._feed_version if version is None else version

    def _store(self, records_df: DataFrame, files: FileSet) -> None:
        table = self.plan.full_name
        settings = self.plan.settings
        source_names = ", ".join(self.plan.sources) or self.plan.name
        spec = TableSpec(
            settings.partition_by,
            f"Raw records of {source_names}, from the landing folder {files.root}",
            {GENERATION_PROPERTY: self.generation},
        )
        if settings.parse_mode == "DROPMALFORMED":
            parse_error = with_pushdown_barrier(col(records.PARSE_ERROR))
            records_df = records_df.withColumn(records.PARSE_ERROR, parse_error).filter(
                col(records.PARSE_ERROR).isNull()
            )
        output_df = records_df.drop(*_WORKING_COLUMNS)
        if not settings.dedupe:
            rows_written = appends.append_file_records(
                output_df, files, table, spec, self._overwrite, whole_files=True
            )
        else:
            if settings.hash_buckets:
                spec = replace(
                    spec, buckets=BucketSpec(lineage.RECORD_HASH, settings.hash_buckets)
                )
            rows_written = appends.append_new_records(
                output_df, table, spec, self._overwrite
            )
        self._rows_written += rows_written

    def _store_and_quarantine(self, records_df: DataFrame, files: FileSet) -> None:
        error_codes = col(records.PARSE_ERROR), concat_ws(
            ":", lineage.SOURCE_FORMAT, records.PARSE_ERROR
        )
        is_rejected = any_of(
            null_safe_isin(code, self.plan.settings.quarantine) for code in error_codes
        )
        raw_if_rejected = when(is_rejected, col(records.RAW_RECORD))
        pruned_df = records_df.withColumn(records.RAW_RECORD, raw_if_rejected).drop(
            records.ORIGINAL_VALUES
        )
        with cached(pruned_df) as cached_df:
            rejected_df = cached_df.filter(is_rejected).select(
                lit(self.plan.name).alias("table_name"),
                col(records.PARSE_ERROR).alias("reason"),
                col(records.RAW_RECORD).alias("raw_record"),
                col(records.IS_LINE).alias("is_line"),
                lineage.FILE_PATH,
                lineage.SOURCE_FORMAT,
                lineage.INGEST_TIME,
                sha1(records.RAW_RECORD).alias(lineage.RECORD_HASH),
            )
            spec = TableSpec(
                comment=f"Records kept out of {self.plan.full_name}, with the reason"
            )
            quarantine_table = quarantine_table_name(self.plan.full_name)
            appends.append_file_records(
                rejected_df, files, quarantine_table, spec, self._overwrite
            )
            self._store(cached_df.filter(~is_rejected), files)
