"""Look into a landing folder before loading it: samples, inferred types and header drift."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    min_by,
    sort_array,
    struct,
)

from cupel.frames import null_safe_join, create_local_df, materialize, union_all
from cupel.functions import names
from cupel.functions.columns import with_pushdown_barrier
from cupel.functions.lineage import FILE_PATH, SOURCE_FORMAT
from cupel.plans.discovery import IngestJob, TablePlan, plan_tables
from cupel.plans.loader import open_readers, resolve_payload_schema
from cupel.session import run_in_parallel
from cupel.sources import records
from cupel.sources.csv_files import ColumnType, CsvReader
from cupel.sources.json_files import CONTAINER_KINDS, JsonReader, scalar_type
from cupel.sources.landing import FileSet
from cupel.sources.settings import TableSettings

SAMPLES_SCHEMA = """
    table_name string, sample_no int, format string, rel_path string, record string,
    table_schema string
"""
CSV_COLUMNS_SCHEMA = (
    "table_name string, column_name string, data_type string, filled bigint"
)
JSON_FIELDS_SCHEMA = (
    "table_name string, field_path string, data_type string, filled bigint"
)


def sample_tables(
    spark: SparkSession, job: IngestJob, sample_size: int = 3
) -> DataFrame:
    """Return the resolved schema and a sample of parseable records for each planned table."""

    def sample_table(plan: TablePlan) -> list[dict[str, Any]]:
        with open_readers(plan.files, plan.formats, plan.settings) as readers:
            schema = resolve_payload_schema(readers, plan.settings)
            is_parseable = ~col(records.PARSE_ERROR).eqNullSafe("broken")
            records_df = union_all(reader.typed(schema) for reader in readers).select(
                col(SOURCE_FORMAT).alias("format"),
                col(FILE_PATH).alias("rel_path"),
                col(records.ORIGINAL_VALUES)[0].alias("record"),
                with_pushdown_barrier(is_parseable).alias("readable"),
            )
            table_info = {
                "table_name": plan.name,
                "table_schema": schema.simpleString(),
            }
            return [
                {**table_info, **row.asDict(), "sample_no": sample_no}
                for sample_no, row in enumerate(
                    records_df.filter("readable").take(sample_size), start=1
                )
            ]

    samples = run_in_parallel(
        spark, sample_table, plan_tables(spark, replace(job, mode="dry-run"))
    )
    return create_local_df(spark, chain.from_iterable(samples), SAMPLES_SCHEMA)


def infer_csv_column_types(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Infer the column types of every CSV table from a full scan of its values."""

    def infer_types(read_group: tuple[FileSet, TableSettings]) -> list[ColumnType]:
        with CsvReader(*read_group) as reader:
            return reader.column_types(_table_name_from_path(job))

    columns = chain.from_iterable(
        run_in_parallel(spark, infer_types, _group_by_read_options(spark, job, "csv"))
    )
    report_rows = [
        {**column._asdict(), "table_name": column.group} for column in columns
    ]
    return create_local_df(spark, report_rows, CSV_COLUMNS_SCHEMA)


def infer_json_field_types(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Infer the scalar field types of every JSON table, by field path (e.g. ``address.city``)."""
    kind_counts_by_field = defaultdict(Counter)
    for files, settings in _group_by_read_options(spark, job, "json"):
        with JsonReader(files, settings) as reader:
            for row in reader.field_kinds(_table_name_from_path(job)):
                if row.kind not in CONTAINER_KINDS:
                    path = "".join(
                        "[]" if name is None else f".{name}" for name in row.path
                    )
                    kind_counts_by_field[row.table_name, path[1:]][
                        row.kind
                    ] += row.values
    report_rows = [
        dict(
            table_name=table,
            field_path=path,
            data_type=scalar_type(kinds),
            filled=kinds.total(),
        )
        for (table, path), kinds in kind_counts_by_field.items()
    ]
    return create_local_df(spark, report_rows, JSON_FIELDS_SCHEMA)


def read_csv_headers(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Return one row per CSV file with its ``rel_path``, ``table_name`` and header ``names``."""
    readers = (
        CsvReader(files, settings)
        for files, settings in _group_by_read_options(spark, job, "csv")
    )
    headers = union_all(reader.headers() for reader in readers)
    return headers.select("rel_path", _table_name_from_path(job), "names")


def detect_header_drift(headers: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compare each table's header layouts with the header of its earliest file.

    ``arrivals`` is a folder listing or an archive that maps ``rel_path`` to ``landed_at``.
    """
    layouts = (
        headers.join(arrivals.select("rel_path", "landed_at"), "rel_path")
        .groupBy("table_name", "names")
        .agg(
            count("*").alias("file_count"),
            F.min(struct("landed_at", "rel_path")).alias("first_file"),
            F.max("landed_at").alias("last_seen"),
        )
    )
    layouts = materialize(layouts)
    baselines = layouts.groupBy("table_name").agg(
        min_by("names", "first_file").alias("baseline")
    )

    def format_difference(left_col: str, right_col: str) -> Column:
        return array_join(sort_array(array_except(left_col, right_col)), ",")

    is_reordered = array_intersect("names", "baseline") != array_intersect(
        "baseline", "names"
    )
    return null_safe_join(layouts, baselines, ["table_name"]).select(
        "table_name",
        array_join("names", ",").alias("layout"),
        "file_count",
        col("first_file.landed_at").alias("first_seen"),
        "last_seen",
        format_difference("names", "baseline").alias("added"),
        format_difference("baseline", "names").alias("missing"),
        is_reordered.alias("reordered"),
    )


def _table_name_from_path(job: IngestJob) -> Column:
    return names.table_name(names.source_name(col("rel_path"), job.naming)).alias(
        "table_name"
    )


def _group_by_read_options(
    spark: SparkSession, job: IngestJob, file_format: str
) -> Iterator[tuple[FileSet, TableSettings]]:
    """Group tables by read options so that each group needs only one scan."""
    groups = defaultdict(list)
    for plan in plan_tables(spark, replace(job, mode="dry-run", require_files=False)):
        if plan.file_counts[file_format]:
            groups[frozenset(plan.settings.options(file_format).items())].append(plan)
    if not groups:
        yield FileSet.under(spark, job.root).at([]), TableSettings()
    for plans in groups.values():
        first_plan = plans[0]
        if job.naming == "filename":
            files = first_plan.files.with_stems(
                source for plan in plans for source in plan.sources
            )
        else:
            patterns = tuple(
                pattern for plan in plans for pattern in plan.files.patterns
            )
            files = replace(first_plan.files, patterns=patterns)
        yield files, first_plan.settings
