"""Load the silver layer: clean every bronze table and overwrite the matching silver table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from cupel.frames import as_schema, create_local_df
from cupel.functions.columns import column, utc_time
from cupel.functions.lineage import INGEST_TIME, RESCUED_DATA, SILVER_TIME
from cupel.operators import cleaning
from cupel.operators.dedupe import get_version_order_columns
from cupel.operators.expectations import Expectation, enforce_expectations
from cupel.operators.profiling import profile_key_columns
from cupel.plans import outcomes
from cupel.session import run_in_parallel
from cupel.sources import tables
from cupel.sources.tables import TableSpec

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    table_name string, key_columns string, bronze_rows bigint, distinct_rows bigint,
    silver_rows bigint, status string, exception string, recovered_rows bigint, rescued_rows bigint
"""
# Temporary column name that makes cleaning treat the rescued data as payload.
_RESCUED_AS_PAYLOAD = "rescued data (kept)"


@dataclass(frozen=True)
class SilverSettings:
    """Cleaning settings for one table.

    Attributes:
        keys: The business key. None uses the first column with a key-like name; () means no key.
        min_key_share: Minimum ratio of distinct values to distinct rows for an auto-detected key.
            A fact table's first column is usually a foreign key, which would fail this check.
        newest_by: Columns that order the versions of a key. The payload breaks any ties.
        expectations: Data quality rules enforced on the bronze rows before cleaning.
        wider_types: New types for the named columns. Rescued values that fit them are recovered.
        keep_rescued: Keep ``_rescued_data``, so rows that differ only in it are not deduplicated.
        cast_types: Cast string columns to their narrowest lossless type before cleaning.
        rules: Table-specific transformations, applied in order after the generic cleaning.
        sort_by: Sort each file by these columns to enable data skipping for filters on them.
    """

    keys: Sequence[str] | None = None
    min_key_share: float = 0.0
    newest_by: Sequence[str] = (INGEST_TIME,)
    expectations: Sequence[Expectation] = ()
    wider_types: StructType | str | None = None
    keep_rescued: bool = False
    cast_types: bool = False
    rules: Sequence[Callable[[DataFrame], DataFrame]] = ()
    sort_by: Sequence[str] = ()


def load_silver(
    spark: SparkSession,
    bronze_schema: str,
    silver_schema: str,
    settings: Mapping[str, SilverSettings] | None = None,
    load_time: datetime | None = None,
    count_distinct: bool = True,
) -> DataFrame:
    """Rebuild a silver table from each table of the bronze schema, and report one row per table.

    A table that fails gets the status ERROR and keeps its previous silver version. Disabling
    ``count_distinct`` saves a shuffle per keyed table and leaves its ``distinct_rows`` null.
    The report counts bronze rows with recovered values and those that still have rescued data.
    """
    table_names = tables.list_tables(spark, bronze_schema)
    tables.create_schema(spark, silver_schema)
    load_time = load_time or datetime.now(UTC)

    def load_and_report(name: str) -> dict[str, Any]:
        source = f"{bronze_schema}.{name}"
        target = f"{silver_schema}.{name}"
        table_settings = (settings or {}).get(name, SilverSettings())
        return {"table_name": name} | outcomes.run_with_status(
            source,
            lambda: _load_table(
                spark, source, target, table_settings, load_time, count_distinct
            ),
        )

    return create_local_df(
        spark, run_in_parallel(spark, load_and_report, table_names), REPORT_SCHEMA
    )


def publish_silver(
    df: DataFrame, table: str, comment: str, load_time: datetime | None = None
) -> DataFrame:
    """Add the load timestamp, overwrite the silver table and return its contents."""
    timestamped_df = df.withColumn(SILVER_TIME, utc_time(load_time))
    tables.replace(timestamped_df, table, TableSpec(comment=comment))
    return tables.read(df.sparkSession, table)


def _load_table(
    spark: SparkSession,
    source: str,
    target: str,
    settings: SilverSettings,
    load_time: datetime,
    count_distinct: bool,
) -> dict[str, Any]:
    df = tables.read(spark, source)
    if settings.wider_types:
        df = cleaning.recover_rescued(df, as_schema(settings.wider_types))
    counts = _count_bronze(df)
    if settings.keep_rescued:
        df = df.withColumnRenamed(RESCUED_DATA, _RESCUED_AS_PAYLOAD)
    elif rescued_rows := counts["rescued_rows"]:
        log.warning(
            "%s: %d rows lose values; set wider_types or keep_rescued",
            source,
            rescued_rows,
        )
    if settings.expectations:
        df, _ = enforce_expectations(df, settings.expectations)
    if settings.cast_types:
        df = cleaning.cast_to_narrowest(df)

    keys = _choose_keys(df, source, settings)
    observation = Observation() if keys and count_distinct else None
    df = cleaning.clean_records(
        df, keys, get_version_order_columns(df, settings.newest_by), observation
    )
    df = df.withColumnRenamed(_RESCUED_AS_PAYLOAD, RESCUED_DATA)
    for rule in settings.rules:
        df = df.transform(rule)
    if settings.sort_by:
        df = df.sortWithinPartitions(*map(column, settings.sort_by))
    silver_rows = publish_silver(
        df, target, f"Cleaned rows of {source}", load_time
    ).count()

    distinct_rows = None
    if observation:
        distinct_rows = observation.get.get("distinct_rows") or 0
    elif not keys and not settings.rules:
        distinct_rows = silver_rows
    return counts | {
        "key_columns": ",".join(keys) or None,
        "distinct_rows": distinct_rows,
        "silver_rows": silver_rows,
    }


def _count_bronze(df: DataFrame) -> dict[str, int]:
    is_recovered = (
        col(cleaning.RECOVERED) if cleaning.RECOVERED in df.columns else lit(False)
    )
    counts_df = df.agg(
        count("*").alias("bronze_rows"),
        count_if(is_recovered).alias("recovered_rows"),
        count(RESCUED_DATA if RESCUED_DATA in df.columns else lit(None)).alias(
            "rescued_rows"
        ),
    )
    return counts_df.collect()[0].asDict()


def _choose_keys(df: DataFrame, source: str, settings: SilverSettings) -> Sequence[str]:
    if settings.keys is not None:
        return settings.keys
    keys = cleaning.detect_key(df)
    if keys and settings.min_key_share:
        profile = profile_key_columns(df).filter("chosen").first()
        if profile.distinct_values < settings.min_key_share * profile.distinct_rows:
            log.warning(
                "%s: %s is no key; it would lose %d rows",
                source,
                *keys,
                profile.rows_lost,
            )
            return ()
    return keys
