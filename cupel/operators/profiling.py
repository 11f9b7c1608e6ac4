"""Column profiling and key discovery, for validating keys before deduplicating on them."""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    json_object_keys,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from cupel.frames import create_local_df
from cupel.functions.columns import all_of, column, comparable_columns
from cupel.functions.lineage import RESCUED_DATA, payload_columns
from cupel.functions.sketches import distinct_sketch
from cupel.operators.cleaning import clean_records, find_key_candidates

type ColumnSet = tuple[str, ...]

KEY_PROFILE_SCHEMA = """
    column_name string, chosen boolean, distinct_rows bigint, null_rows bigint,
    distinct_values bigint, rows_lost bigint, is_key boolean
"""
NEAR_KEYS_SCHEMA = (
    "key_columns string, key_size int, distinct_keys bigint, distinct_rows bigint"
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column.

    Runs in a single scan, with each task emitting only one small sketch per column.
    """
    values = comparable_columns(df.schema, df.columns)
    profiles = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_rows"),
            least(_estimate_distinct_count(value), F.count(value)).alias(
                "approx_distinct"
            ),
        )
        for name, value in zip(df.columns, values, strict=True)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_values(df: DataFrame) -> DataFrame:
    """Return the data type and exact non-null and distinct counts for each payload column."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(dict(df.dtypes)[name].removesuffix("_ntz")).alias("data_type"),
            F.count(column(name)).alias("filled"),
            count_distinct(column(name)).alias("distinct_values"),
        )
        for name in payload_columns(df)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_fields(bronze: DataFrame) -> DataFrame:
    """Count, per field, the records that have it in its own column or only in rescued data."""
    non_null_names = [
        when(column(name).isNotNull(), name) for name in payload_columns(bronze)
    ]
    stored = array_compact(array(*non_null_names).cast("array<string>"))
    rescued = coalesce(json_object_keys(RESCUED_DATA), array())
    fields = bronze.select(stored.alias("stored"), rescued.alias("rescued")).select(
        posexplode(array_union("stored", "rescued")).alias("position", "field_name"),
        F.size("stored").alias("stored_fields"),
    )
    is_stored = col("position") < col("stored_fields")
    return fields.groupBy("field_name").agg(
        count_if(is_stored).alias("stored"), count_if(~is_stored).alias("rescued")
    )


def profile_key_columns(df: DataFrame) -> DataFrame:
    """For each column with a key-like name, count the distinct rows lost by deduplicating on it."""
    candidates = find_key_candidates(payload_columns(df))
    if not candidates:
        return create_local_df(df.sparkSession, [], KEY_PROFILE_SCHEMA)

    def profile_key(name: str) -> Column:
        row_count = F.count("*")
        distinct_count = count_distinct(column(name))
        return struct(
            lit(name).alias("column_name"),
            lit(name == candidates[0]).alias("chosen"),
            row_count.alias("distinct_rows"),
            (row_count - F.count(column(name))).alias("null_rows"),
            distinct_count.alias("distinct_values"),
            (row_count - distinct_count).alias("rows_lost"),
            (row_count == distinct_count).alias("is_key"),
        )

    profiles = clean_records(df, keys=()).agg(
        array(*map(profile_key, candidates)).alias("profiles")
    )
    return profiles.select(inline("profiles"))


def find_near_keys(
    df: DataFrame, candidates: Collection[str], min_percent: int = 95
) -> DataFrame:
    """Find minimal column sets whose cardinality is at least ``min_percent`` of the distinct rows.

    Cardinalities are counted exactly, one set size at a time. A set is pruned if it contains a key
    already found, or if its upper bound is below the threshold. A set's cardinality is at most that
    of any one of its columns times that of the remaining columns.
    """
    names = [name for name in df.columns if name in candidates]
    distinct_rows = clean_records(df, keys=()).count()
    threshold = max(-(-distinct_rows * min_percent // 100), 1)

    near_keys: dict[ColumnSet, int] = {}
    upper_bounds: dict[ColumnSet, int] = {}
    for size in range(1, len(names) + 1):
        column_sets = [
            cols
            for cols in combinations(names, size)
            if not _has_proper_subset(cols, near_keys)
        ]
        upper_bounds |= {
            cols: _distinct_count_upper_bound(cols, upper_bounds, distinct_rows)
            for cols in column_sets
        }
        if viable_sets := [
            cols for cols in column_sets if upper_bounds[cols] >= threshold
        ]:
            upper_bounds |= dict.fromkeys(viable_sets, 0) | _count_distinct(
                df, names, viable_sets
            )
            near_keys |= {
                cols: upper_bounds[cols]
                for cols in viable_sets
                if upper_bounds[cols] >= threshold
            }

    report = [
        {
            "key_columns": ",".join(cols),
            "key_size": len(cols),
            "distinct_keys": count,
            "distinct_rows": distinct_rows,
        }
        for cols, count in near_keys.items()
    ]
    return create_local_df(df.sparkSession, report, NEAR_KEYS_SCHEMA)


def _estimate_distinct_count(value: Column) -> Column:
    return hll_sketch_estimate(distinct_sketch(value))


def _has_proper_subset(cols: ColumnSet, column_sets: Collection[ColumnSet]) -> bool:
    return any(set(other) < set(cols) for other in column_sets)


def _distinct_count_upper_bound(
    cols: ColumnSet, upper_bounds: dict[ColumnSet, int], distinct_rows: int
) -> int:
    splits = [
        ((name,), tuple(other for other in cols if other != name)) for name in cols
    ]
    return min(
        [
            distinct_rows,
            *(
                upper_bounds[single] * upper_bounds[rest]
                for single, rest in splits
                if rest
            ),
        ]
    )


def _count_distinct(
    df: DataFrame, names: Sequence[str], column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    """Count each set's distinct null-free tuples exactly, in one job. Omit sets that have none."""

    def build_key_struct(set_index: int, cols: ColumnSet) -> Column:
        values = [when(lit(name in cols), column(name)) for name in names]
        all_non_null = all_of(column(name).isNotNull() for name in cols)
        return struct(when(all_non_null, set_index).alias("number"), *values)

    exploded = df.select(
        inline(array(*[build_key_struct(*pair) for pair in enumerate(column_sets)]))
    )
    counts = (
        exploded.filter(col("number").isNotNull()).distinct().groupBy("number").count()
    )
    return {column_sets[set_index]: count for set_index, count in counts.collect()}
