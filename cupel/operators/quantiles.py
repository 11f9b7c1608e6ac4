"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    min_by,
    percentile_approx,
    raise_error,
    sequence,
    when,
)

from cupel.frames import join_group_aggregates

# The sketch's rank error is at most 1 / accuracy; brackets extend this multiple of it each way.
_BRACKET_WIDTH = 4


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    parts: int,
    accuracy: int = 20_000,
) -> DataFrame:
    """Compute the exact quantiles that split each group's non-null values into equal ``parts``.

    Returns ``group_cols``, ``cut`` (1 to parts - 1), ``lower`` and ``upper``. For n values and
    q = cut / parts, ``lower`` has rank ceil(qn) and ``upper`` has rank floor(qn) + 1. They differ
    only when the cut point falls between two values.

    The first pass brackets each quantile with a Greenwald-Khanna sketch. The second counts the
    values below the bracket and keeps the distinct values inside it, about 10 / ``accuracy`` of
    the group. Only those are sorted. ``df`` is scanned twice, so it should be cheap to read.
    """
    df = df.filter(col(value_col).isNotNull()).select(*group_cols, value_col)
    numeric_value = col(value_col).cast("double")
    candidates = (
        join_group_aggregates(
            df,
            _estimate_quantile_brackets(df, numeric_value, group_cols, parts, accuracy),
            group_cols,
        )
        .filter(numeric_value <= col("high"))
        .withColumn("inside", when(numeric_value >= col("low"), col(value_col)))
        .groupBy(*group_cols, "cut", "size", "inside")
        .count()
    )
    rank_window = Window.partitionBy(*group_cols, "cut").orderBy(
        asc_nulls_first("inside")
    )
    ranked = candidates.withColumn("reached", F.sum("count").over(rank_window) * parts)
    target = col("size") * col("cut")
    return ranked.groupBy(*group_cols, "cut").agg(
        _first_value_at_rank(col("reached") >= target).alias("lower"),
        _first_value_at_rank(col("reached") > target).alias("upper"),
    )


def _estimate_quantile_brackets(
    df: DataFrame,
    numeric_value: Column,
    group_cols: Sequence[str],
    parts: int,
    accuracy: int,
) -> DataFrame:
    margin = _BRACKET_WIDTH / accuracy
    percentiles = [
        min(max(cut / parts + offset, 0.0), 1.0)
        for cut in range(1, parts)
        for offset in (-margin, margin)
    ]
    bounds_df = df.groupBy(*group_cols).agg(
        count("*").alias("size"),
        percentile_approx(numeric_value, percentiles, accuracy).alias("edges"),
    )
    return bounds_df.withColumn(
        "cut", explode(sequence(lit(1), lit(parts - 1)))
    ).select(
        *group_cols,
        "cut",
        "size",
        element_at("edges", col("cut") * 2 - 1).alias("low"),
        element_at("edges", col("cut") * 2).alias("high"),
    )


def _first_value_at_rank(reaches_rank: Column) -> Column:
    """Return the smallest value reaching the target rank. Fail the job if outside the bracket."""
    quantile = min_by("inside", when(reaches_rank, col("reached")))
    return coalesce(quantile, raise_error(lit("a quantile lies outside its bracket")))
