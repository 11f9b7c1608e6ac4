"""The retailer's landing folder, restored from its archive into a private workspace."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.names import source_name
from cupel.plans import bronze
from cupel.plans.discovery import IngestJob
from cupel.plans.outcomes import raise_on_error
from cupel.retail import dataset
from cupel.retail.settings import OVERRIDES
from cupel.sources.archive import extract_archive
from cupel.sources.settings import TableSettings
from cupel.workspace import Workspace


class LandingZone:
    """An empty landing folder, the archive that fills it and the ``job`` that loads it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.workspace = Workspace(spark)
        self.archive = dataset.read(spark, data_dir, dataset.LANDING_ARCHIVE)
        self.job = IngestJob(
            self.workspace.landing, self.workspace.bronze, overrides=OVERRIDES
        )

    def loading(
        self, settings: Mapping[str, TableSettings], **job_overrides: Any
    ) -> Self:
        """Configure the job to load only the tables in ``settings``, even if they have no files."""
        load_options = {
            "tables": list(settings),
            "overrides": settings,
            "require_files": False,
        }
        self.job = replace(self.job, mode="load", **load_options, **job_overrides)
        return self

    def loading_sources(
        self, settings: Mapping[str, TableSettings], **job_overrides: Any
    ) -> Self:
        """Restrict extraction and loading to the given sources. Names must match the archive exactly."""
        self.archive = self.archive.filter(
            source_name(col("rel_path"), "folder").isin(*settings)
        )
        return self.loading(
            {source.lower(): config for source, config in settings.items()},
            **job_overrides,
        )

    def land(self, condition: Column | None = None) -> Self:
        """Extract archived files into the landing folder, optionally filtered by ``condition``."""
        extract_archive(
            self.archive if condition is None else self.archive.filter(condition),
            self.job.root,
        )
        return self

    def ingest(self, **job_overrides: Any) -> DataFrame:
        """Run the ingestion job with the given parameter overrides. Raise if any table fails."""
        return raise_on_error(
            bronze.ingest(self.spark, replace(self.job, **job_overrides))
        )

    def table(self, name: str) -> DataFrame:
        return self.workspace.read(f"{self.workspace.bronze}.{name}")


def early_and_late_filters() -> list[Column]:
    """Return two filters: files that landed before 2024, and files that landed from 2024 onward."""
    return dataset.build_period_filters(dataset.START_OF_2024, time="landed_at")
