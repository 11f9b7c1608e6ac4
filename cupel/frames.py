"""DataFrame helpers shared by all layers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DecimalType, MapType, StructType

from cupel.errors import LimitExceededError
from cupel.functions.columns import all_of, column, quoted
from cupel.session import scratch_path

METADATA_LIMIT_SETTING = "spark.cupel.maxMetadataRows"
# Row limit for broadcasting a narrow lookup table, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow, so no Python workers are needed."""
    struct_type = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, matching fields by name recursively.

    Fields that are missing or do not have the expected nested type become null.
    """
    return rows.select(_conform_fields(column, rows.schema, as_schema(schema)))


def _conform_fields(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> list[Column]:
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    return [
        _conform_value(
            get_field(field.name), source_types.get(field.name.lower()), field.dataType
        ).alias(field.name)
        for field in target_schema
    ]


def _conform_value(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = _conform_fields(value.getField, source_type, target_type)
        return when(value.isNotNull(), struct(*fields))
    is_nested = isinstance(target_type, StructType | ArrayType | MapType)
    if source_type is None or (
        is_nested and type(source_type) is not type(target_type)
    ):
        value = lit(None)
    return value.cast(target_type)


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Intended as the last step before display."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: column(name).cast("double") for name in decimal_cols}
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared ``join_keys`` with null-safe equality. Supports inner and left-sided joins."""
    key_aliases = {
        key: f"_right_key_{position}" for position, key in enumerate(join_keys)
    }
    condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def drop_null_rows(
    rows: DataFrame, column_names: Sequence[str], how: str = "any"
) -> DataFrame:
    """Drop rows where any (or all) of the given columns are null. NaN is not treated as null."""
    sql_operator = {"any": " AND ", "all": " OR "}[how]
    return rows.where(
        sql_operator.join(f"{quoted(name)} IS NOT NULL" for name in column_names)
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if ``limit`` is exceeded."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise LimitExceededError(f"found more than {limit} {description}")
    return collected


def collect_metadata(rows: DataFrame, description: str) -> list[Row]:
    """Collect data-dependent metadata, such as names or types, up to the session's row limit."""
    limit = int(rows.sparkSession.conf.get(METADATA_LIMIT_SETTING, "100000"))
    return collect_bounded(
        rows, limit, f"{description}; raise {METADATA_LIMIT_SETTING} to allow them"
    )


def join_group_aggregates(
    rows: DataFrame, agg_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's aggregates using null-safe equality.

    Shuffling on low-cardinality keys would put all rows in a few tasks, so the aggregates are
    counted and broadcast if small. Only high-cardinality keys use a shuffle join, where adaptive
    query execution splits skewed partitions.
    """
    agg_df = materialize(agg_df)
    can_broadcast = agg_df.count() <= MAX_BROADCAST_ROWS
    return null_safe_join(
        rows, broadcast(agg_df) if can_broadcast else agg_df, group_keys
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read the result back.

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
