"""Incrementally propagate batches of new and corrected sales lines through silver to gold."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.columns import any_of
from cupel.operators.sales import FACT_TABLES
from cupel.plans import gold, upsert
from cupel.session import run_in_parallel
from cupel.sources import tables
from cupel.sources.tables import Partition

# Gold table property holding a high-water mark per channel: the last silver merge it includes.
INCLUDED_MERGES = "cupel.included_merges"


def restate_sales(
    spark: SparkSession,
    batches: Mapping[str, DataFrame],
    keys: Sequence[str],
    silver_schema: str,
    gold_schema: str,
) -> list[Partition]:
    """Upsert a bronze batch into each named silver fact table, then refresh gold.

    Returns the rebuilt partitions: the old and new partitions of every changed line. Gold commits
    its high-water marks in the same swap as its aggregates, so the next run recovers from a failure
    between the upsert and the refresh, and replaying a batch is a no-op.
    """

    def merge_batch(fact: str) -> None:
        upsert.merge_latest(batches[fact], f"{silver_schema}.{fact}", keys)

    run_in_parallel(spark, merge_batch, batches)
    gold.rebuild_own_sales_base(spark, silver_schema)
    star = gold.SilverStar(spark, silver_schema)
    table = f"{gold_schema}.{gold.MONTHLY_SALES}"
    last_merges = {
        name: upsert.last_merge(spark, star.full_name(fact))
        for name, fact in FACT_TABLES.items()
    }
    new_properties = {INCLUDED_MERGES: json.dumps(last_merges)}

    properties = (
        tables.get_table_spec(spark, table).properties
        if tables.exists(spark, table)
        else {}
    )
    if INCLUDED_MERGES not in properties:
        monthly_sales_df = gold.build_monthly_sales(
            spark,
            silver_schema,
            gold_schema,
            require_rows=False,
            properties=new_properties,
        )
        return gold.collect_partitions(monthly_sales_df)
    changed_since_refresh = any_of(
        (col("channel") == channel) & (col(upsert.CHANGED_IN) > high_water_mark)
        for channel, high_water_mark in json.loads(properties[INCLUDED_MERGES]).items()
    )
    return gold.refresh_monthly_sales(
        spark, silver_schema, gold_schema, changed_since_refresh, new_properties
    )
