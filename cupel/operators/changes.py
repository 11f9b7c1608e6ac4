"""Compute change feeds between table versions and incrementally update aggregates from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from cupel.frames import conform_to_schema
from cupel.functions.columns import column, comparable_columns
from cupel.functions.lineage import payload_columns

CHANGE_TYPE = "_change_type"


def is_removal() -> Column:
    """Return whether a change feed row is a delete or an update preimage."""
    return col(CHANGE_TYPE).isin("delete", "update_preimage")


def compute_change_feed(
    old_df: DataFrame | None, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and update images that turn ``old_df`` into ``new_df``.

    Both versions must have one row per key, so the join has no hot key. Keys are compared null-safely
    and metadata columns are ignored. If ``old_df`` is None, every row is an insert.
    """
    new_df = new_df.select([column(name) for name in payload_columns(new_df)])
    if old_df is None:
        return new_df.withColumn(CHANGE_TYPE, lit("insert"))

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct(*map(column, keys)).alias("key"), struct("*").alias(side)
        )

    def build_image(side: str, change_type: str) -> Column:
        return col(side).withField(CHANGE_TYPE, lit(change_type))

    joined = pack_rows(conform_to_schema(old_df, new_df.schema), "old").join(
        pack_rows(new_df, "new"), "key", "full"
    )
    before, after = comparable_columns(joined.schema, ["old", "new"])
    update_images = array(
        build_image("old", "update_preimage"), build_image("new", "update_postimage")
    )
    images = (
        when(before.isNull(), array(build_image("new", "insert")))
        .when(after.isNull(), array(build_image("old", "delete")))
        .when(before != after, update_images)
    )
    return joined.select(inline(images))


def apply_changes_to_aggregates(
    summary: DataFrame | None,
    changes: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Incrementally update grouped counts and sums using only a change feed.

    Deletes and preimages are subtracted, while inserts and postimages are added, so an update can
    move a row between groups. ``sum_cols`` maps each summary column to its source column. Groups
    with no remaining rows are dropped.
    """

    def signed_sum(value: Column) -> Column:
        return coalesce(F.sum(when(is_removal(), -value).otherwise(value)), lit(0))

    totals = changes.groupBy(*group_cols).agg(
        signed_sum(lit(1)).alias(count_col),
        *[signed_sum(column(source)).alias(name) for name, source in sum_cols.items()],
    )
    if summary is not None:
        sum_exprs = [F.sum(name).alias(name) for name in (count_col, *sum_cols)]
        totals = conform_to_schema(
            summary.unionByName(totals).groupBy(*group_cols).agg(*sum_exprs),
            totals.schema,
        )
    return totals.filter(col(count_col) > 0)
