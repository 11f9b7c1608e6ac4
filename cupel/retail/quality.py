"""Jobs that profile and audit the bronze tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.frames import union_all
from cupel.operators import profiling
from cupel.operators.integrity import check_foreign_keys
from cupel.plans import audit
from cupel.retail import dataset, settings
from cupel.session import run_in_parallel
from cupel.workspace import Workspace


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    profiler: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    def profile_table(table_name: str) -> DataFrame:
        profile_df = profiler(dataset.read(spark, data_dir, table_name), table_name)
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return union_all(run_in_parallel(spark, profile_table, table_names))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column with a key-like name, count the rows that deduplicating on it would drop."""
    table_names = (*dataset.BRONZE_TABLES, "dim_product")
    return _profile_tables(
        spark, data_dir, table_names, lambda df, _: profiling.profile_key_columns(df)
    )


def composite_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal column sets that are at least 95% unique in the sales and stock count tables."""

    def find_keys(df: DataFrame, table_name: str) -> DataFrame:
        return profiling.find_near_keys(df, settings.KEY_CANDIDATES[table_name])

    return _profile_tables(spark, data_dir, list(settings.KEY_CANDIDATES), find_keys)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count of every bronze column."""
    table_names = dataset.BRONZE_TABLES
    return _profile_tables(
        spark, data_dir, table_names, lambda df, _: profiling.profile_columns(df)
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and ambiguous values for each foreign key in the sales star schema."""
    foreign_keys = settings.FOREIGN_KEYS
    table_names = sorted(
        {name for fk in foreign_keys for name in (fk.child_table, fk.parent_table)}
    )
    return check_foreign_keys(
        dataset.read_all(spark, data_dir, table_names), foreign_keys
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every bronze table load in an audit table and return the history."""
    audit_table = f"{Workspace(spark).gold}.load_history"
    audit.record_loads(
        dataset.read_all(spark, data_dir, dataset.BRONZE_TABLES), audit_table
    )
    return audit.read_load_history(spark, audit_table)


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables found in the bronze schema with their column and row counts."""
    workspace = Workspace(spark)
    workspace.attach(
        workspace.bronze, dataset.get_table_paths(data_dir, dataset.BRONZE_TABLES)
    )
    inventory_df = audit.build_inventory(spark, workspace.bronze)
    return inventory_df.select(
        "table_name", "column_count", "payload_columns", "row_count", "status"
    )
