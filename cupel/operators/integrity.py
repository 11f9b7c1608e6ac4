"""Referential integrity checks for null foreign keys, orphans and duplicate parent keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from cupel.frames import create_local_df, union_all
from cupel.functions.columns import column

VERDICT = "verdict"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, counting the child rows that a join would drop or duplicate.

    Child and parent rows are counted per key in a single aggregation. There is no row-level join,
    so hot keys and duplicate parent keys add no extra cost.
    """
    key_dfs = [
        tables[table].select(
            lit(fk_index).alias("link"),
            column(name).alias("key"),
            lit(is_child_side).alias("is_child"),
        )
        for fk_index, fk in enumerate(foreign_keys)
        for table, name, is_child_side in (
            (fk.child_table, fk.child_column, True),
            (fk.parent_table, fk.parent_column, False),
        )
    ]
    if len({df.schema["key"].dataType for df in key_dfs}) > 1:
        key_dfs = [df.withColumn("key", col("key").cast("string")) for df in key_dfs]
    is_child = col("is_child")
    has_key = col("key").isNotNull()
    parent_count = col("parents")

    def count_child_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("children")))

    metrics = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(count_if(is_child).alias("children"), count_if(~is_child).alias("parents"))
        .groupBy("link")
        .agg(
            F.sum("children").alias("child_rows"),
            count_child_rows(~has_key).alias("null_rows"),
            count_child_rows(has_key & (parent_count == 0)).alias("orphan_rows"),
            count_if(has_key & (parent_count == 0)).alias("orphan_keys"),
            count_child_rows(has_key & (parent_count > 1)).alias("ambiguous_rows"),
        )
    )
    foreign_keys_df = create_local_df(
        metrics.sparkSession,
        [{"link": fk_index, **vars(fk)} for fk_index, fk in enumerate(foreign_keys)],
        "link int, child_table string, child_column string",
    )
    return foreign_keys_df.join(metrics, "link", "left").drop("link").fillna(0)


def judge_sales_lines(
    lines: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with each sales line's first validation failure, or 'accepted'."""
    known_dates = dates.select(col("date_key").alias("known_date"))
    known_products = products.select(col("product_key").alias("known_product"))
    has_null_key = (
        col("sales_order_number").isNull() | col("sales_order_line_number").isNull()
    )
    verdict = (
        when(has_null_key, "no_key")
        .when(col("known_date").isNull(), "unknown_date")
        .when(col("known_product").isNull(), "unknown_product")
        .when(col("sales_amount").isNull(), "no_amount")
        .otherwise(ACCEPTED)
    )
    return (
        lines.join(known_dates, col("order_date_key") == col("known_date"), "left")
        .join(known_products, col("product_key") == col("known_product"), "left")
        .select(*lines.columns, verdict.alias(VERDICT))
    )
