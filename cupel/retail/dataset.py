"""Readers and time filters for the retail dataset, a directory of named Parquet tables."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.columns import all_of, utc_time
from cupel.functions.lineage import INGEST_TIME
from cupel.session import run_in_parallel

LANDING_ARCHIVE = "landing_files"
BRONZE_TABLES = (
    "fact_internet_sales",
    "fact_reseller_sales",
    "dim_customer",
    "stock_counts",
)

# Cutoff timestamps used to replay the dataset's history in batches.
START_OF_2023 = datetime(2023, 1, 1)
START_OF_2024 = datetime(2024, 1, 1)
MID_2024 = datetime(2024, 7, 1)
DECEMBER_2024 = datetime(2024, 12, 1)
END_OF_ORDERS = datetime(2025, 1, 1)
END_OF_ARRIVALS = datetime(2025, 2, 1)


def get_table_paths(data_dir: str, table_names: Iterable[str]) -> dict[str, str]:
    return {name: f"{data_dir}/{name}.parquet" for name in table_names}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_paths(data_dir, [table_name])[table_name])


def read_all(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    dfs = run_in_parallel(spark, lambda name: read(spark, data_dir, name), table_names)
    return dict(zip(table_names, dfs, strict=True))


def in_time_range(
    start: datetime | None, end: datetime | None, time: str = INGEST_TIME
) -> Column:
    """Build the predicate ``start <= time < end``. A bound of None leaves that side unbounded."""
    lower_bound = [col(time) >= utc_time(start)] if start else []
    upper_bound = [col(time) < utc_time(end)] if end else []
    return all_of(lower_bound + upper_bound)


def build_period_filters(*cutoffs: datetime, time: str = INGEST_TIME) -> list[Column]:
    """Build one filter per period, split at the cutoffs. The first and last are open-ended."""
    return [
        in_time_range(start, end, time)
        for start, end in pairwise([None, *cutoffs, None])
    ]
