"""Spark session setup, the shared scratch directory and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cupel import storage
from cupel.errors import PreflightError

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

JOB_DEFAULTS = {
    # Always split skewed partitions in joins that are too large to broadcast.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Landing files are mostly small, and the default open cost limits a task to 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM won't JIT-compile larger methods, and casting every field easily exceeds the limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep one sketch per gold row in a hash table instead of sorting all the sales lines.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Store streaming state on executor disks and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let the many tables and streams in one application share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``settings``."""
    builder = SparkSession.builder.appName("cupel")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the config defaults that the jobs rely on, without overriding explicitly set values."""
    parallelism = str(max(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_JOBS))
    # Cap listing parallelism, or Spark starts one task per path.
    sizing_defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    if is_local(spark):
        sizing_defaults["spark.sql.shuffle.partitions"] = parallelism
        sizing_defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = (
            "5000"
        )
    for key, value in (JOB_DEFAULTS | sizing_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise PreflightError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that the cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid for the application's lifetime."""
    return f"{_scratch_root(spark, get_shared_dir(spark))}/{prefix}-{unique_suffix()}"


@cache
def _scratch_root(spark: SparkSession, parent: str) -> str:
    return storage.create_temp_dir(spark, parent)


def unique_suffix() -> str:
    """Return a short random suffix that is valid in paths and table names."""
    return uuid.uuid4().hex[:12]


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small tables do not queue behind large ones.

    Results keep the order of ``items``. Each job inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
