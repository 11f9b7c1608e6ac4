"""File system and catalog operations missing from the DataFrame API, called via Spark's JVM."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def qualify(spark: SparkSession, path: str) -> str:
    """Return ``path`` as Spark reports it: absolute, with a scheme and no trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def count_names(spark: SparkSession, folder: str) -> int:
    """Count the entries directly inside ``folder`` without fetching their names from the JVM."""
    fs, hadoop_path = _resolve(spark, folder)
    return len(fs.listStatus(hadoop_path))


def make_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify(spark, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Raise if ``path`` already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system. Raise if ``target`` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    temp_dir = make_dir(spark, f"{parent}/cupel-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def list_partition_locations(spark: SparkSession, table: str) -> list[str]:
    """Return each partition's location from the catalog, without listing any files.

    ``table`` is parsed as a SQL identifier.
    """
    state = spark._jsparkSession.sessionState()
    identifier = state.sqlParser().parseTableIdentifier(table)
    no_filter = spark._jvm.scala.Option.empty()
    partitions = state.catalog().listPartitions(identifier, no_filter).toIndexedSeq()
    return [
        unquote(partitions.apply(i).location().toString())
        for i in range(partitions.size())
    ]


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which the session always splits a file across tasks."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
