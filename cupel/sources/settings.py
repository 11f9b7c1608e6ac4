"""Per-table ingestion settings and their defaults."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from cupel.frames import as_schema
from cupel.functions.lineage import INGEST_DATE

FORMATS = ("csv", "json")
PARSE_ERROR_TYPES = ("broken", "too_many_fields", "too_few_fields", "bad_value")
PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
_PARSE_ERRORS_BY_FORMAT = [
    f"{file_format}:{error_type}"
    for file_format in FORMATS
    for error_type in PARSE_ERROR_TYPES
]

# Read options use Spark's option names, lowercased.
DEFAULT_OPTIONS = {
    "csv": {
        "header": "true",
        "inferschema": "true",
        "multiline": "false",
        "delimiter": ",",
    },
    "json": {"multiline": "true"},
}
LENIENT_JSON_OPTIONS = (
    "allowbackslashescapinganycharacter",
    "allowcomments",
    "allownumericleadingzeros",
    "allowsinglequotes",
    "allowunquotedcontrolchars",
    "allowunquotedfieldnames",
)
_OPTION_ALIASES = {"sep": "delimiter", "charset": "encoding"}
_KNOWN_OPTIONS = {
    *DEFAULT_OPTIONS["csv"],
    *LENIENT_JSON_OPTIONS,
    "comment",
    "dateformat",
    "emptyvalue",
    "encoding",
    "escape",
    "ignoreleadingwhitespace",
    "ignoretrailingwhitespace",
    "linesep",
    "locale",
    "mode",
    "nullvalue",
    "quote",
    "timestampformat",
}


def is_option_enabled(
    options: Mapping[str, str], name: str, default: bool = False
) -> bool:
    return options.get(name, str(default)).lower() == "true"


@dataclass(frozen=True)
class TableSettings:
    """Read and write settings for a single table.

    Attributes:
        read_options: Spark reader options that override the defaults. ``mode`` controls whether a
            record with a parse error is stored, dropped, or fails the table's entire load.
        infer_types: If False, undeclared columns stay strings. Overrides the ``inferSchema`` option.
        schema: An explicit schema. The table gets exactly these columns; other fields are rescued.
        column_types: Type overrides for the named columns. The files still determine which exist.
        by_position: Map CSV fields to the explicit schema by position instead of by header.
        json_as_text: Cast JSON values for declared columns from their text, as for CSV, so that
            "7" is valid in a numeric column. By default the JSON type must match.
        formats: The formats to load. Defaults to CSV if the table has any CSV files, else JSON.
        partition_by: Partition columns. An empty list disables partitioning.
        dedupe: Deduplicate records within and across loads.
        hash_buckets: Number of record hash buckets for a new deduplicated table, which is also
            its number of write tasks. Defaults to the session's shuffle partition count.
        identity: Deduplication key columns, compared by typed value. Defaults to the record's
            full original content, which is independent of inferred types.
        quarantine: Parse error types that route a record to the quarantine table instead of bronze.
            A format prefix, as in 'csv:bad_value', limits an entry to that format.
    """

    read_options: Mapping[str, str | bool] = field(default_factory=dict)
    infer_types: bool | None = None
    schema: StructType | str | None = None
    column_types: StructType | str | None = None
    by_position: bool = False
    json_as_text: bool = False
    formats: Sequence[str] = ()
    partition_by: Sequence[str] = (INGEST_DATE,)
    dedupe: bool = True
    hash_buckets: int | None = None
    identity: Sequence[str] = ()
    quarantine: Collection[str] = ()

    def __post_init__(self):
        for label, values, allowed in (
            ("read options", self._own_options(), _KNOWN_OPTIONS),
            ("modes", [self.parse_mode], PARSE_MODES),
            ("formats", self.formats, FORMATS),
            ("faults", self.quarantine, [*PARSE_ERROR_TYPES, *_PARSE_ERRORS_BY_FORMAT]),
        ):
            if unknown := sorted(set(values) - set(allowed)):
                raise ValueError(
                    f"unknown {label} {unknown}; choose from {sorted(allowed)}"
                )
        if self.by_position and not self.schema:
            raise ValueError("binding by position needs a pinned schema")

    def options(self, file_format: str) -> dict[str, str]:
        """Return the default read options, overridden by ``read_options``, then ``infer_types``."""
        merged = {**DEFAULT_OPTIONS[file_format], **self._own_options()}
        if self.infer_types is not None:
            merged["inferschema"] = str(self.infer_types).lower()
        return merged

    @property
    def parse_mode(self) -> str:
        return self._own_options().get("mode", "PERMISSIVE").upper()

    def declared(self) -> StructType:
        """Return the schema of the columns whose types are declared rather than inferred."""
        return as_schema(self.schema or self.column_types or StructType()).toNullable()

    def _own_options(self) -> dict[str, str]:
        return {
            _OPTION_ALIASES.get(name.lower(), name.lower()): (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
            for name, value in self.read_options.items()
        }
