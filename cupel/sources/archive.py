"""Landing archives: a directory's history as a table of ``rel_path``, ``landed_at`` and ``body``.

Restoring an archive, in full or up to a given date, reproduces the ingest input at that time.
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from cupel import storage
from cupel.sources.landing import describe_files

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}
_DIR_CACHE_SIZE = 1024


def list_archive(archive_df: DataFrame) -> DataFrame:
    """Return the archived files as a directory listing."""
    size_bytes = octet_length("body").cast("bigint")
    return describe_files(archive_df.withColumn("size_bytes", size_bytes))


def extract_archive(archive_df: DataFrame, target_dir: str) -> None:
    """Write each archived file to its relative path under ``target_dir``, on the executors.

    Each file is written under a hidden temporary name and then renamed, so a stream watching the
    directory never reads a partial file and task retries are idempotent.
    """
    scheme, _, location = storage.qualify(
        archive_df.sparkSession, target_dir
    ).partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        make_dir = lru_cache(_DIR_CACHE_SIZE)(file_system.create_dir)
        for batch in batches:
            for path, body in zip(
                batch["rel_path"].to_pylist(), batch["body"], strict=True
            ):
                if ".." in path.split("/"):
                    raise ValueError(
                        f"the archived path {path!r} leaves the landing folder"
                    )
                target_path = f"{root}/{path}"
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                make_dir(parent_dir)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = archive_df.select("rel_path", "body").mapInArrow(
        write_files, "files bigint"
    )
    counts_df.write.format("noop").mode("append").save()
