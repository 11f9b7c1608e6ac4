"""Stream a landing folder into a bronze table.

A CSV or JSON stream needs its schema before it starts, which rules out new and reordered columns.
So the stream carries *arrivals*: one row per new file, found by an anti-join of the folder's
listing and appended to a Parquet folder that Spark's file source follows. Each micro-batch stays a
DataFrame, goes through the same loader as a batch load, and is stored before Spark commits it.
"""

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cupel import storage
from cupel.errors import LoadError
from cupel.frames import cached, create_local_df
from cupel.plans.discovery import TablePlan
from cupel.plans.loader import TableLoader
from cupel.sources import tables
from cupel.streaming import sinks

type BatchListener = Callable[[str, int, int], None]

_ARRIVALS_SCHEMA = "rel_path string, ext string, size_bytes bigint, landed_at timestamp, found_at bigint"
_POLL_SECONDS = 0.02


class TableStream:
    """A running file ingestion stream for one table.

    Without an ``interval`` it processes the backlog and stops. ``on_batch`` is called with the
    table name, batch ID and file count after each micro-batch is loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: TableLoader,
        interval: str | None = None,
        on_batch: BatchListener | None = None,
    ):
        self.files_loaded = 0
        self.loader = loader
        self._spark = spark
        self._on_batch = on_batch
        self._seen_until = -1
        self._listed_until = -1
        self._publishing = threading.Lock()
        self._checkpoint = checkpoint = checkpoint_path(spark, loader)
        self._arrivals = storage.make_dir(spark, f"{checkpoint}/arrivals")
        self.look_for_files(loader.plan)

        reader_options = (
            {"maxFilesPerTrigger": 1} if loader.job.max_files_per_batch else {}
        )
        reader = spark.readStream.schema(_ARRIVALS_SCHEMA).options(**reader_options)
        self.query = sinks.start(
            reader.parquet(self._arrivals),
            self._load_batch,
            f"{checkpoint}/progress",
            interval,
        )

    def look_for_files(self, plan: TablePlan) -> None:
        """Discover the plan's new files and publish them to the stream."""
        self.loader.plan = plan
        listing_df = plan.files.listing().filter(col("ext").isin(*plan.formats))
        new_files_df = listing_df.join(self._arrived(), "rel_path", "left_anti").select(
            "rel_path",
            "ext",
            "size_bytes",
            "landed_at",
            lit(time.time_ns()).alias("found_at"),
        )
        with cached(new_files_df):
            if not new_files_df.count():
                return
            if batch_size := self.loader.job.max_files_per_batch:
                self._publish_in_order(new_files_df, batch_size)
            else:
                writer = new_files_df.hint("rebalance").write.option(
                    "maxRecordsPerFile", 0
                )
                writer.parquet(self._arrivals, mode="append")

    def wait_for_files(self, count: int) -> None:
        """Block until the stream has loaded ``count`` files in total. Raise if it stops first."""
        while self.files_loaded < count:
            if not self.query.isActive:
                raise self.query.exception() or LoadError("the stream has been stopped")
            time.sleep(_POLL_SECONDS)

    def stop(self) -> None:
        """Wait for a long-running stream to load and commit pending files, then stop it."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()

    def _publish_in_order(self, files_df: DataFrame, batch_size: int) -> None:
        """Write manifests of ``batch_size`` files in parallel, then publish them in path order."""
        spark = self._spark
        temp_dir = storage.create_temp_dir(spark, self._checkpoint)
        batches_df = _assign_batches(files_df, batch_size, f"{temp_dir}/ranges")
        staging_dir = f"{temp_dir}/lists"
        batches_df.write.option("maxRecordsPerFile", 0).parquet(
            staging_dir, partitionBy="batch"
        )
        num_batches = sum(
            name.startswith("batch=") for name in storage.list_names(spark, staging_dir)
        )
        with self._publishing:
            for batch in range(num_batches):
                batch_dir = f"{staging_dir}/batch={batch}"
                (name,) = (
                    n
                    for n in storage.list_names(spark, batch_dir)
                    if n.endswith(".parquet")
                )
                # Spark's file source orders by modification time, so each must be unique.
                self._listed_until = max(
                    self._listed_until + 1, time.time_ns() // 1_000_000
                )
                storage.set_modification_time(
                    spark, f"{batch_dir}/{name}", self._listed_until
                )
                storage.move(
                    spark,
                    f"{batch_dir}/{name}",
                    f"{self._arrivals}/{batch:010d}-{name}",
                )

    def _arrived(self) -> DataFrame:
        """Read all arrivals so far, waiting for any backlog that is still being published."""
        with self._publishing:
            return self._spark.read.schema(_ARRIVALS_SCHEMA).parquet(self._arrivals)

    def _load_batch(self, arrivals_df: DataFrame, batch_id: int) -> None:
        if self.loader.job.max_files_per_batch:
            self._look_ahead(arrivals_df)
        files = self.loader.plan.files.only(arrivals_df)
        if files.chosen.count:
            self.loader.load(files, files.chosen.formats)
        self.files_loaded += files.chosen.count
        if self._on_batch:
            self._on_batch(self.loader.plan.name, batch_id, files.chosen.count)

    def _look_ahead(self, arrivals_df: DataFrame) -> None:
        """Have the loader inspect the whole backlog before its first micro-batch is written."""
        found_at = arrivals_df.agg(F.min("found_at")).collect()[0][0] or -1
        if found_at > self._seen_until:
            backlog_df = self._arrived().filter(col("found_at") >= found_at)
            files = self.loader.plan.files.only(backlog_df)
            self.loader.look_ahead(files, files.chosen.formats)
            self._seen_until = backlog_df.agg(F.max("found_at")).collect()[0][0]


def _assign_batches(files_df: DataFrame, batch_size: int, temp_dir: str) -> DataFrame:
    """Assign a zero-based ``batch`` per ``batch_size`` files in path order, and repartition by it.

    Range partitions are numbered in parallel, and only one row per partition is collected.
    """
    spark = files_df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialize the ranges: their boundaries are sampled and could change if recomputed.
    (
        files_df.repartitionByRange(num_partitions, "rel_path")
        .sortWithinPartitions("rel_path")
        .withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
        .write.parquet(temp_dir)
    )
    partitioned_df = spark.read.schema(
        f"{_ARRIVALS_SCHEMA}, part int, id bigint"
    ).parquet(temp_dir)
    partition_stats = (
        partitioned_df.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    id_offsets, offset = [], 0
    for partition_id, first_id, count in sorted(partition_stats):
        id_offsets.append({"part": partition_id, "shift": offset - first_id})
        offset += count
    return (
        partitioned_df.join(
            broadcast(create_local_df(spark, id_offsets, "part int, shift bigint")),
            "part",
        )
        .select(
            *files_df.columns, expr(f"(id + shift) div {batch_size}").alias("batch")
        )
        .repartition(num_partitions, "batch")
    )


def checkpoint_path(spark: SparkSession, loader: TableLoader) -> str:
    """Where a table's current generation keeps its progress, outside the landing folder."""
    job = loader.job
    root = (
        job.checkpoint_root
        or f"{tables.get_schema_location(spark, job.bronze_schema)}/_checkpoints"
    )
    return f"{root}/{loader.plan.name}/{loader.generation}"
