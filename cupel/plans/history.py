"""Audit log of per-table results for every ingest run, including failures."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, lit, when

from cupel.frames import create_local_df
from cupel.functions.columns import utc_time
from cupel.plans import outcomes
from cupel.session import unique_suffix
from cupel.sources import tables
from cupel.sources.tables import TableSpec

HISTORY_TABLE = "ingest_history" + tables.LOG_SUFFIX
CREATED = "Created"
APPENDED = "Appended"
OVERWRITTEN = "Overwritten"

_ENTRY_SCHEMA = """
    table_name string, file_count bigint, operation string, rows_written bigint, table_rows bigint,
    status string, exception string
"""


def record_run(
    spark: SparkSession,
    bronze_schema: str,
    ingest_mode: str,
    load_time: datetime | None,
    entries: Iterable[Mapping[str, Any]],
) -> None:
    """Append one history row for each table in a run."""
    run_metadata = {
        "run_id": lit(unique_suffix()),
        "ingest_mode": lit(ingest_mode),
        "loaded_at": utc_time(load_time),
        "recorded_at": utc_time(datetime.now(UTC)),
    }
    entries_df = (
        create_local_df(spark, entries, _ENTRY_SCHEMA)
        .withColumns(run_metadata)
        .coalesce(1)
    )
    tables.append(
        entries_df,
        f"{bronze_schema}.{HISTORY_TABLE}",
        TableSpec(comment="Every run of the ingest"),
    )


def read_history(spark: SparkSession, bronze_schema: str) -> DataFrame:
    """Return all recorded runs, with ``version`` numbering each table's successful runs from 0."""
    succeeded = col("status") == outcomes.OK
    success_count = count_if(succeeded).over(
        Window.partitionBy("table_name").orderBy("recorded_at")
    )
    history_df = tables.read(spark, f"{bronze_schema}.{HISTORY_TABLE}")
    return history_df.withColumn("version", when(succeeded, success_count - 1))
