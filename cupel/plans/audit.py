"""Table auditing: post-load checks, load history and per-layer inventory."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, lit, row_number

from cupel.frames import create_local_df, union_all
from cupel.functions import lineage
from cupel.operators.dedupe import distinct_rows
from cupel.plans import outcomes
from cupel.session import run_in_parallel
from cupel.sources import tables
from cupel.sources.tables import TableSpec

CHECKS_SCHEMA = "table_name string, check_name string, observed bigint, passed boolean"
INVENTORY_SCHEMA = """
    table_name string, column_count bigint, payload_columns bigint, row_count bigint,
    file_count bigint, partition_by string, comment string, status string, exception string
"""
SAMPLE_ROWS = 3

LAYER_CHECKS = {
    "bronze": ("partitioned", "commented", "has_rows", "sample_read"),
    "silver": ("has_rows", "sample_read", "no_duplicates", "no_metadata", "stamped"),
    "gold": ("commented", "has_rows", "sample_read"),
}


def _count_duplicate_rows(rows: DataFrame, _: TableSpec) -> int:
    dedup_cols = lineage.payload_columns(rows) + [
        n for n in rows.columns if n == lineage.RESCUED_DATA
    ]
    return rows.count() - distinct_rows(rows, dedup_cols).count()


def _count_raw_layer_columns(rows: DataFrame, _: TableSpec) -> int:
    return sum(name.startswith(lineage.RAW_LAYER_PREFIXES) for name in rows.columns)


# Each check computes a metric. Checks prefixed with 'no_' pass at zero, the others when positive.
_CHECK_METRICS: Mapping[str, Callable[[DataFrame, TableSpec], int]] = {
    "partitioned": lambda _, spec: int(lineage.INGEST_DATE in spec.partition_by),
    "commented": lambda _, spec: int(bool(spec.comment)),
    "stamped": lambda rows, _: int(lineage.SILVER_TIME in rows.columns),
    "has_rows": lambda rows, _: rows.count(),
    "sample_read": lambda rows, _: len(rows.take(SAMPLE_ROWS)),
    "no_duplicates": _count_duplicate_rows,
    "no_metadata": _count_raw_layer_columns,
}


def verify_tables(
    spark: SparkSession, schema: str, table_names: Sequence[str], checks: Sequence[str]
) -> DataFrame:
    """Return one row per table and check, with the observed metric and whether it passed.

    The 'exists' check always runs, and the others are skipped for a missing table. A check that
    raises an error fails with a null metric and does not stop the remaining checks.
    """
    if unknown := sorted(set(checks) - set(_CHECK_METRICS)):
        raise ValueError(
            f"unknown checks {unknown}; choose from {sorted(_CHECK_METRICS)}"
        )

    def verify_table(name: str) -> list[dict[str, Any]]:
        return [
            {
                "table_name": name,
                "check_name": check,
                "observed": observed,
                "passed": _check_passes(check, observed),
            }
            for check, observed in _collect_check_metrics(
                spark, f"{schema}.{name}", checks
            ).items()
        ]

    return create_local_df(
        spark,
        chain.from_iterable(run_in_parallel(spark, verify_table, table_names)),
        CHECKS_SCHEMA,
    )


def failed_checks(
    spark: SparkSession,
    table: str,
    checks: Sequence[str],
    partition_by: Sequence[str] = (),
) -> list[str]:
    """Return a table's failed checks, plus 'partitioned' if not partitioned on ``partition_by``."""
    metrics = _collect_check_metrics(spark, table, checks)
    if metrics["exists"] and partition_by:
        partition_cols = {
            name.lower() for name in tables.get_table_spec(spark, table).partition_by
        }
        metrics["partitioned"] = partition_cols >= {
            name.lower() for name in partition_by
        }
    return [
        check
        for check, observed in metrics.items()
        if not _check_passes(check, observed)
    ]


def _check_passes(check: str, observed: int | None) -> bool:
    return observed == 0 if check.startswith("no_") else bool(observed)


def _collect_check_metrics(
    spark: SparkSession, table: str, checks: Sequence[str]
) -> dict[str, int | None]:
    if not tables.exists(spark, table):
        return {"exists": 0}
    load_table = cache(
        lambda: (tables.read(spark, table), tables.get_table_spec(spark, table))
    )

    def compute_metric(check: str) -> int | None:
        return outcomes.run_with_status(
            table, lambda: {check: _CHECK_METRICS[check](*load_table())}
        ).get(check)

    return {"exists": 1} | {check: compute_metric(check) for check in checks}


def build_inventory(spark: SparkSession, schema: str) -> DataFrame:
    """List a layer's tables with their column, row and file counts, partitioning and comment."""

    def collect_stats(table: str) -> dict[str, Any]:
        df = tables.read(spark, table)
        spec = tables.get_table_spec(spark, table)
        return {
            "column_count": len(df.columns),
            "payload_columns": len(lineage.payload_columns(df)),
            "row_count": df.count(),
            "file_count": tables.count_files(spark, table),
            "partition_by": ",".join(spec.partition_by),
            "comment": spec.comment,
        }

    def describe_table(name: str) -> dict[str, Any]:
        table = f"{schema}.{name}"
        return {"table_name": name} | outcomes.run_with_status(
            table, partial(collect_stats, table)
        )

    inventory_rows = run_in_parallel(
        spark, describe_table, tables.list_tables(spark, schema)
    )
    return create_local_df(spark, inventory_rows, INVENTORY_SCHEMA)


def record_loads(bronze_tables: Mapping[str, DataFrame], audit_table: str) -> None:
    """Append any unrecorded loads of the given tables to the audit table.

    A load is identified by its ``_ingest_ts`` value. Only the two lineage columns are read.
    """
    lineage_df = union_all(
        df.select(
            lit(name).alias("table_name"),
            col(lineage.INGEST_TIME).alias("loaded_at"),
            lineage.FILE_PATH,
        )
        for name, df in bronze_tables.items()
    )
    load_keys = ["table_name", "loaded_at"]
    loads = lineage_df.groupBy(*load_keys).agg(
        count_distinct(lineage.FILE_PATH).alias("file_count"),
        count("*").alias("rows_written"),
    )
    recorded_loads = tables.read_if_exists(lineage_df.sparkSession, audit_table)
    if recorded_loads is not None:
        loads = loads.join(recorded_loads, load_keys, "left_anti")
    tables.append(
        loads, audit_table, TableSpec(comment="One row per load of a bronze table")
    )


def read_load_history(spark: SparkSession, audit_table: str) -> DataFrame:
    """Return the recorded loads with a zero-based version and running row total per table."""
    load_window = Window.partitionBy("table_name").orderBy("loaded_at")
    return tables.read(spark, audit_table).select(
        "table_name",
        (row_number().over(load_window) - 1).cast("bigint").alias("version"),
        "loaded_at",
        "file_count",
        "rows_written",
        F.sum("rows_written").over(load_window).alias("table_rows"),
        lead("rows_written").over(load_window).isNull().alias("is_latest"),
    )
