"""Z-order clustering with boundaries derived from the data distribution.

A row's slice ID takes its bits from the clustering columns in round-robin order. Each bit records
whether the row is above the median of the rows that share its bit prefix. Interleaving the bits of
raw values would put most rows in a few slices for skewed or correlated columns; median splits keep
the slices balanced and work for any sortable type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit, struct

from cupel.frames import collect_bounded
from cupel.functions.columns import column

SLICE = "_cupel_slice"

_SAMPLE_PER_SLICE = 200
_SEED = 7


def assign_slices(
    df: DataFrame, cluster_cols: Sequence[str], num_slices: int = 64
) -> DataFrame:
    """Add each row's slice ID, from 0 to ``num_slices`` - 1, without shuffling.

    With two columns, a given value of either occurs in about sqrt(``num_slices``) slices. Medians
    are estimated from a sample whose size depends only on ``num_slices``.
    """
    if num_slices < 1 or num_slices.bit_count() != 1:
        raise ValueError(f"slices must be a power of two, not {num_slices}")
    points = df.select(*map(column, cluster_cols))
    sample_size = num_slices * _SAMPLE_PER_SLICE
    sample = points.sample(
        fraction=min(1.0, sample_size / max(points.count(), 1)), seed=_SEED
    )
    cells = [collect_bounded(sample, 2 * sample_size, "sampled points")]

    sliced_df = df.withColumn(SLICE, lit(0))
    for level in range(num_slices.bit_length() - 1):
        # The other columns break ties, so even a very frequent value is split across slices.
        axes = [
            (level + offset) % len(cluster_cols) for offset in range(len(cluster_cols))
        ]
        splits = [_split_at_median(cell, axes) for cell in cells]
        medians = array(
            *[_literal_point(median, axes, points) for _, median, _ in splits]
        )
        point = struct(
            *[column(cluster_cols[axis]).alias(f"axis_{axis}") for axis in axes]
        )
        above_median = (point > medians[col(SLICE)]).cast("int")
        sliced_df = sliced_df.withColumn(SLICE, col(SLICE) * 2 + above_median)
        cells = [half for lower, _, upper in splits for half in (lower, upper)]
    return sliced_df


def _split_at_median(
    cell: list[Row], axes: Sequence[int]
) -> tuple[list[Row], Row | None, list[Row]]:
    """Return (points <= median, median, points > median). Nulls sort first."""
    if not cell:
        return [], None, []

    def sort_key(point: Row) -> list[tuple]:
        return [(point[axis] is not None, point[axis]) for axis in axes]

    median = sorted(cell, key=sort_key)[(len(cell) - 1) // 2]
    lower = [point for point in cell if sort_key(point) <= sort_key(median)]
    return (
        lower,
        median,
        [point for point in cell if sort_key(point) > sort_key(median)],
    )


def _literal_point(point: Row | None, axes: Sequence[int], points: DataFrame) -> Column:
    return struct(
        *[
            lit(point and point[axis])
            .cast(points.schema[axis].dataType)
            .alias(f"axis_{axis}")
            for axis in axes
        ]
    )
