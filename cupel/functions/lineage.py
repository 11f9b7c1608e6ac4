"""Lineage metadata columns and record hashing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha1, struct, to_json

from cupel.functions.columns import comparable_columns

INGEST_TIME = "_ingest_ts"
INGEST_DATE = "p_ingest_date"
FILE_PATH = "_ingest_file_path"
FILE_NAME = "_ingest_file_name"
INGEST_COPIES = "_ingest_copies"
SOURCE_FORMAT = "_source_format"
RECORD_HASH = "_input_record_hash"
RESCUED_DATA = "_rescued_data"
SILVER_TIME = "_silver_loaded_at"

RAW_LAYER_PREFIXES = ("_ingest", "_bronze")
_METADATA_PREFIXES = (*RAW_LAYER_PREFIXES, "_cupel")
_METADATA_COLUMNS = {INGEST_DATE, SOURCE_FORMAT, RECORD_HASH, RESCUED_DATA, SILVER_TIME}

# Spark's default JSON formats truncate to milliseconds, so distinct rows could get the same hash.
_HASH_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_metadata_column(name: str) -> bool:
    """Return whether a column holds load metadata rather than source data."""
    return (
        name.lower().startswith(_METADATA_PREFIXES) or name.lower() in _METADATA_COLUMNS
    )


def payload_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-metadata columns, in table order."""
    return [name for name in df.columns if not is_metadata_column(name)]


def record_hash(df: DataFrame, column_names: Sequence[str] | None = None) -> Column:
    """Return the SHA-1 of the given columns (default: the payload) serialized as a JSON object.

    Fields are sorted by lowercase name and nulls are omitted, so the hash stays stable when the
    table gains a column or a file lists its columns in a different order.
    """
    sorted_names = sorted(
        name.lower()
        for name in (payload_columns(df) if column_names is None else column_names)
    )
    values = comparable_columns(df.schema, sorted_names)
    fields = [
        value.alias(name) for name, value in zip(sorted_names, values, strict=True)
    ]
    return sha1(to_json(struct(*fields), _HASH_JSON_OPTIONS))


def ingest_date() -> Column:
    """Return the ingestion date, the default partition column for bronze tables."""
    return col(INGEST_TIME).cast("date")
