"""Parse JSON with Python's standard library in cases where Spark's parser would alter it.

Spark rewrites 1.50 as 1.5, reorders keys and ignores trailing content. This module preserves number
formatting and key order, and requires the input to be exactly one JSON value.
"""

import json
import re
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

RECORD_TYPE = (
    "normal string, texts string, members map<string, string>, misfits array<string>"
)

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_ARRAY_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*\Z")


class ParsedRecord(NamedTuple):
    """The result of parsing a JSON record against a schema.

    ``normal`` is the record with lowercase keys and no null fields. ``texts`` is the record
    projected onto the schema. ``misfits`` names the top-level ``members`` that do not fully match it.
    """

    normal: str | None = None
    texts: str | None = None
    members: list[tuple[str, str]] | None = None
    misfits: list[str] | None = None


class _RawNumber(str):
    """A JSON number stored as its original source text."""


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len({name.lower() for name, _ in pairs}) < len(pairs):
        raise ValueError("a name is repeated, so one of its values would be lost")
    return dict(pairs)


_DECODER = json.JSONDecoder(
    parse_float=_RawNumber,
    parse_int=_RawNumber,
    parse_constant=_reject_constant,
    object_pairs_hook=_build_object,
)
_dump = json.JSONEncoder(ensure_ascii=False).encode


def parse_record(
    text: str, schema: StructType, expects_string: Mapping[str, bool]
) -> ParsedRecord:
    """Parse a record against a string-typed schema. Malformed records yield an all-null result.

    ``expects_string`` restricts the listed fields to JSON strings (True) or other scalars (False).
    """
    try:
        record = _DECODER.decode(text)
        if not isinstance(record, dict):
            return ParsedRecord()
        if "\\u" in text:
            # Unpaired surrogates cannot be stored. Replace them with a question mark, as Spark does.
            record = _DECODER.decode(
                _to_compact_json(record).encode(errors="replace").decode()
            )
        fields = {
            name.lower(): value for name, value in record.items() if value is not None
        }
        projected, mismatched_fields = {}, []
        for name, value in fields.items():
            is_string, dropped = type(value) is str, []
            if (
                name in schema.names
                and expects_string.get(name, is_string) == is_string
            ):
                projected[name] = _project_to_shape(
                    value, schema[name].dataType, dropped
                )
            if dropped or name not in projected:
                mismatched_fields.append(name)
        string_fields = [(name, _text(value)) for name, value in fields.items()]
        return ParsedRecord(
            _to_compact_json(_normalize(fields)),
            _to_compact_json(projected),
            string_fields,
            mismatched_fields,
        )
    except (ValueError, RecursionError):
        return ParsedRecord()


def find_record_spans(body: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each record in a JSON array containing only objects.

    Any other input is treated as a single record.
    """
    spans, separator = [], _ARRAY_START.match(body)
    if separator and _ARRAY_END.match(body, separator.end()):
        return []
    while separator and body.startswith("{", separator.end()):
        try:
            _, end = _DECODER.raw_decode(body, separator.end())
        except (ValueError, RecursionError):
            break
        spans.append((separator.end(), end))
        if _ARRAY_END.match(body, end):
            return spans
        separator = _COMMA.match(body, end)
    return [(0, len(body))]


def _to_compact_json(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_dump(name)}:{_to_compact_json(v)}" for name, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return value if isinstance(value, _RawNumber) else _dump(value)


def _text(value: Any) -> str:
    return str(value) if isinstance(value, str) else _to_compact_json(value)


def _normalize(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            name.lower(): _normalize(item)
            for name, item in value.items()
            if item is not None
        }
    return list(map(_normalize, value)) if isinstance(value, list) else value


def _project_to_shape(value: Any, data_type: DataType | None, dropped: list) -> Any:
    """Project ``value`` onto ``data_type``, appending parts that do not match to ``dropped``."""
    match value, data_type:
        case None, _:
            return None
        case _, StringType():
            return _text(value)
        case list(), ArrayType():
            return [
                _project_to_shape(item, data_type.elementType, dropped)
                for item in value
            ]
        case dict(), MapType():
            return {
                name.lower(): _project_to_shape(v, data_type.valueType, dropped)
                for name, v in value.items()
            }
        case dict(), StructType():
            field_types = {field.name: field.dataType for field in data_type}
            return {
                n.lower(): _project_to_shape(v, field_types.get(n.lower()), dropped)
                for n, v in value.items()
            }
        case _, None | ArrayType() | MapType() | StructType():
            dropped.append(value)
            return None
    return _normalize(value)
