"""An isolated set of medallion schemas for trial runs, backfills and tests."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cupel import storage
from cupel.session import apply_defaults, run_in_parallel, scratch_path, unique_suffix
from cupel.sources import tables


class Workspace:
    """Uniquely named bronze, silver and gold schemas in the cluster's shared directory.

    Each is created on first use. The files are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._token = unique_suffix()
        self._folder = scratch_path(spark, "workspace")
        apply_defaults(spark)

    @cached_property
    def bronze(self) -> str:
        return self._new_schema("bronze")

    @cached_property
    def silver(self) -> str:
        return self._new_schema("silver")

    @cached_property
    def gold(self) -> str:
        return self._new_schema("gold")

    @cached_property
    def landing(self) -> str:
        """An initially empty landing folder."""
        return storage.make_dir(self.spark, self.path("landing"))

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def read(self, table: str) -> DataFrame:
        return tables.read(self.spark, table)

    def attach(self, schema: str, paths: Mapping[str, str]) -> None:
        """Register Parquet ``paths``, keyed by table name, in a schema without copying data."""

        def register_table(name: str) -> None:
            tables.register(self.spark, f"{schema}.{name}", paths[name])

        run_in_parallel(self.spark, register_table, paths)

    def _new_schema(self, layer: str) -> str:
        schema = f"{layer}_{self._token}"
        tables.create_schema(self.spark, schema, self.path(layer))
        return schema
