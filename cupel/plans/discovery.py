"""Validate ingest parameters and map source files to target tables."""

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    when,
    xxhash64,
)

from cupel.errors import PreflightError
from cupel.frames import create_local_df, collect_metadata
from cupel.functions import names
from cupel.plans.outcomes import OK, OVER_CAP
from cupel.sources import landing, tables
from cupel.sources.landing import FileSet
from cupel.sources.settings import FORMATS, TableSettings

log = logging.getLogger(__name__)

MODES = ("dry-run", "load")
METHODS = ("stream", "batch")
# Stores the source-to-table mapping when separate_collisions is enabled.
SOURCE_TABLES = "source_tables" + tables.LOG_SUFFIX

_SOURCE_TABLES_SCHEMA = "source string, base_name string, turn int, table_name string"


@dataclass(frozen=True)
class IngestJob:
    """Configuration for an ingest run.

    Attributes:
        root: The landing folder.
        bronze_schema: An existing schema for the raw tables.
        mode: 'dry-run' only plans; 'load' writes.
        method: 'stream' uses a checkpoint to read each file once; 'batch' reads all files.
        naming: Derive table names from each file's top-level 'folder' or its 'filename'.
        overwrite: Replace existing rows and start from new checkpoints.
        overrides: Settings by table name. A table named 'a__2' falls back to the settings for 'a'.
        defaults: Settings for tables without an override.
        tables: Load only these tables. A listed table with no files is created empty.
        load_time: The ingestion timestamp added to each row. Defaults to the current time.
        require_files: Fail if there are no data files to load.
        separate_collisions: Load sources with the same normalized name into separate tables
            instead of merging them. The source-to-table mapping is permanent.
        arrivals: ``landed_at`` by ``rel_path``, for when file times do not reflect arrival order.
        change_feeds: Maintain a row-level change feed for each table.
        max_tables: Load at most this many tables, in arrival order, and report the rest.
        checkpoint_root: Streaming checkpoint location. By default, next to the bronze tables.
        max_files_per_batch: Maximum files per micro-batch when processing a stream's backlog.
    """

    root: str
    bronze_schema: str
    mode: str = "dry-run"
    method: str = "stream"
    naming: str = "folder"
    overwrite: bool = False
    overrides: Mapping[str, TableSettings] = field(default_factory=dict)
    defaults: TableSettings = field(default_factory=TableSettings)
    tables: Sequence[str] = ()
    load_time: datetime | None = None
    require_files: bool = True
    separate_collisions: bool = False
    arrivals: DataFrame | None = None
    change_feeds: bool = False
    max_tables: int | None = None
    checkpoint_root: str | None = None
    max_files_per_batch: int | None = None

    def __post_init__(self):
        for name in ("root", "bronze_schema"):
            if not getattr(self, name):
                raise PreflightError(f"{name} is required")
        for name, allowed in (("mode", MODES), ("method", METHODS)):
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        names.validate_naming_mode(self.naming)

    def settings_of(self, table: str) -> TableSettings:
        base_name = table.partition(landing.COLLISION_SEPARATOR)[0]
        return self.overrides.get(table) or self.overrides.get(base_name, self.defaults)


@dataclass(frozen=True)
class TablePlan:
    """The load plan for one table: its sources, files and settings.

    ``checksum`` is computed from the file paths and changes whenever a file is added or removed.
    """

    name: str
    full_name: str
    settings: TableSettings
    sources: tuple[str, ...]
    files: FileSet
    file_counts: Counter[str]
    checksum: int

    @property
    def formats(self) -> tuple[str, ...]:
        """The formats to load. By default, either format is accepted until the table has files."""
        present = tuple(name for name in FORMATS if self.file_counts[name])
        return tuple(self.settings.formats) or present[:1] or FORMATS

    @property
    def formats_present(self) -> list[str]:
        return [name for name in self.formats if self.file_counts[name]]

    @property
    def files_skipped(self) -> int:
        return sum(
            count
            for name, count in self.file_counts.items()
            if name not in self.formats
        )

    @property
    def path_pattern(self) -> str:
        return ", ".join(self.files.patterns)


def plan_tables(
    spark: SparkSession, job: IngestJob, keep_listing: bool = False
) -> list[TablePlan]:
    """Run the preflight checks and return a plan for each table to load, sorted by name.

    With ``keep_listing``, the plans retain the file listing so an immediate load can reuse it.
    """
    if not spark.catalog.databaseExists(job.bronze_schema):
        raise PreflightError(f"the bronze schema {job.bronze_schema} does not exist")
    landing_files = FileSet.under(spark, job.root)
    if keep_listing and job.naming == "folder":
        landing_files = landing_files.listed_by_entry()
    sources_df = find_sources(landing_files, job).filter(col("status") != OVER_CAP)
    sources = collect_metadata(sources_df, "sources to load")
    by_table = defaultdict(list, {name: [] for name in job.tables})
    for source in sources:
        by_table[source.table_name or ""].append(source)

    plans = [
        _build_table_plan(name, by_table[name], landing_files, job)
        for name in sorted(by_table)
    ]
    file_count = sum(plan.file_counts.total() for plan in plans)
    log.debug("%s: %d data files for %d tables", job.root, file_count, len(plans))
    if job.require_files and not file_count:
        raise PreflightError(f"found no CSV or JSON files to load under {job.root}")
    if job.separate_collisions and job.mode == "load":
        _register_source_tables(spark, job, sources)
    return plans


def find_sources(landing_files: FileSet, job: IngestJob) -> DataFrame:
    """Return one row per source of the job's tables, marked OVER_CAP if beyond ``max_tables``."""
    files_df = landing_files.listing()
    if job.arrivals is not None:
        arrivals_df = job.arrivals.select(
            "rel_path", col("landed_at").cast("timestamp").alias("told")
        )
        files_df = files_df.join(arrivals_df, "rel_path", "left")
        files_df = files_df.withColumn("landed_at", coalesce("told", "landed_at"))
    # A source has at most one folder, and one root-level file per extension variant.
    entry = when(lit(job.naming == "folder"), names.top_level_entry(col("rel_path")))
    sources_df = landing.summarize_sources(
        landing.route_files(files_df, job.naming),
        *[count_if(col("ext") == name).alias(name) for name in FORMATS],
        bit_xor(xxhash64("rel_path")).alias("checksum"),
        collect_set(entry).alias("entries"),
    )
    if job.separate_collisions:
        registered_df = tables.read_if_exists(
            landing_files.spark, f"{job.bronze_schema}.{SOURCE_TABLES}"
        )
        sources_df = landing.separate_collisions(sources_df, registered_df)
    else:
        sources_df = sources_df.withColumn("table_name", col("base_name"))
    if job.max_tables is None:
        sources_df = sources_df.withColumn("status", lit(OK))
    else:
        sources_df = landing.apply_table_limit(sources_df, job.max_tables)
    return (
        sources_df.filter(col("table_name").isin(*job.tables))
        if job.tables
        else sources_df
    )


def _register_source_tables(
    spark: SparkSession, job: IngestJob, sources: Sequence[Row]
) -> None:
    """Persist new source-to-table mappings before loading, so a crash cannot reassign tables."""
    table = f"{job.bronze_schema}.{SOURCE_TABLES}"
    new_df = create_local_df(
        spark, [source.asDict() for source in sources], _SOURCE_TABLES_SCHEMA
    )
    if registered_df := tables.read_if_exists(spark, table):
        new_df = new_df.join(registered_df, "source", "left_anti")
    if not registered_df or not new_df.isEmpty():
        tables.append(
            new_df.coalesce(1),
            table,
            tables.TableSpec(comment="The table of each source"),
        )


def _build_table_plan(
    name: str, sources: Sequence[Row], landing_files: FileSet, job: IngestJob
) -> TablePlan:
    source_names = tuple(sorted(source.source for source in sources))
    if job.naming == "filename" and source_names:
        files = landing_files.with_stems(source_names)
    else:
        files = landing_files.at(
            sorted(entry for source in sources for entry in source.entries)
        )
    return TablePlan(
        name=name,
        full_name=f"{job.bronze_schema}.{name}",
        settings=job.settings_of(name),
        sources=source_names,
        files=files,
        file_counts=Counter(
            {fmt: sum(source[fmt] for source in sources) for fmt in FORMATS}
        ),
        checksum=sum(source.checksum for source in sources),
    )
