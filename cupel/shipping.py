"""Distribute the library to the executors, so it only needs to be installed on the driver."""

import io
import zipfile
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from cupel import storage
from cupel.session import scratch_path


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package into the shared directory and make it importable on Python workers."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        _add_sources(zip_file, resources.files(__package__), __package__)
    path = scratch_path(spark, "library") + ".zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _add_sources(
    zip_file: zipfile.ZipFile, directory: Traversable, prefix: str
) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(zip_file, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
