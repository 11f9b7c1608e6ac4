"""Strict string-to-type casting and type inference for string columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    substring,
    translate,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cupel.functions.columns import quoted, sql_string_literal

CONTAINER_TYPES = (StructType, ArrayType, MapType)

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = _INTEGER + r"(\.[0-9]++)?"
_NUMBER = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]"
_PLAIN_TIMESTAMP = f"{_DATE} {_TIME}"
_LOCAL_TIMESTAMP = rf"{_DATE}([ T]{_TIME}(\.[0-9]{{1,6}})?)?"

# Spark's casts trim whitespace and accept 'yes' as a boolean or '2024' as a date.
# These patterns reject such values.
_PATTERNS = (
    (DecimalType, _DECIMAL),
    (FractionalType, _NUMBER),
    (BooleanType, _BOOLEAN),
    (DateType, _DATE),
    (TimestampNTZType, _LOCAL_TIMESTAMP),
    (TimestampType, _LOCAL_TIMESTAMP + r"(Z|[+-][0-9]{2}:?[0-9]{2})?"),
)

TYPES_BY_NAME: Mapping[str, DataType] = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches the regular expression."""
    return text.rlike(_anchor_pattern(pattern))


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def normalize_number_format(text: Column, decimal_separator: str) -> Column:
    """Normalize a localized number, e.g. '1.234,5' to '1234.5'.

    Digits must be either grouped in threes or ungrouped.
    """
    thousands_separator = {",": ".", ".": ","}[decimal_separator]
    group_separators = (
        thousands_separator + " '\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}’"
    )
    integer_part = rf"[+-]?(?:[0-9]{{1,3}}(?:[{group_separators}][0-9]{{3}})++|[0-9]++)"
    is_number = full_match(text, rf"{integer_part}(?:[{decimal_separator}][0-9]++)?")
    normalized = when(
        is_number, translate(text, decimal_separator + group_separators, ".")
    )
    # When the decimal separator is a comma, '1.5' must not parse as a number.
    return normalized.otherwise(translate(text, thousands_separator, ","))


def fit(
    text: Column,
    data_type: DataType,
    date_format: str | None = None,
    timestamp_format: str | None = None,
) -> Column:
    """Strictly cast ``text`` to ``data_type``, returning null if malformed or out of range.

    ISO dates and timestamps are always accepted. ``date_format`` and ``timestamp_format`` each
    allow one additional format.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, CONTAINER_TYPES):
        return lit(None).cast(data_type)
    if isinstance(data_type, IntegralType):
        # Integral casts only need a guard against trimming, which is much cheaper than a regex.
        is_unpadded = (
            (text >= "+") & (text < ":") & substring(text, -1, 1).between("0", "9")
        )
        return when(is_unpadded, text.try_cast(data_type))
    pattern = next(
        (regex for type_cls, regex in _PATTERNS if isinstance(data_type, type_cls)),
        None,
    )
    if pattern is None:
        return text.try_cast(data_type.simpleString())
    value = when(full_match(text, pattern), text.try_cast(data_type.simpleString()))
    if isinstance(data_type, DateType) and date_format:
        return coalesce(try_to_date(text, date_format), value)
    if isinstance(data_type, TimestampType | TimestampNTZType) and timestamp_format:
        return coalesce(
            try_to_timestamp(text, lit(timestamp_format)).cast(data_type), value
        )
    return value


@dataclass(frozen=True)
class TypeInferrer:
    """Infers the first of ``types`` that is compatible with every value in a string column.

    Each entry in ``shapes`` pairs a regex with its compatible types, narrowest first. Each value
    maps to a bitmask of those types, and the masks are combined map-side with a bitwise AND.
    """

    types: tuple[str, ...]
    shapes: tuple[tuple[str, tuple[str, ...]], ...]

    def agreement(self, col_name: str) -> Column:
        """Aggregate a column into a bitmask of the types compatible with all non-empty values.

        The result is null if there are no such values. The expression is built as SQL because
        wide tables need hundreds of them.
        """
        quoted_col = quoted(col_name)
        when_clauses = " ".join(
            f"WHEN {quoted_col} RLIKE {sql_string_literal(_anchor_pattern(pattern))} "
            f"AND try_cast({quoted_col} AS {compatible_types[0]}) IS NOT NULL "
            f"THEN {self._mask(compatible_types)}"
            for pattern, compatible_types in self.shapes
        )
        return expr(f"bit_and(CASE {when_clauses} WHEN {quoted_col} <> '' THEN 0 END)")

    def choose(self, partial_masks: Iterable[int | None]) -> str:
        """Return the first type set in every non-null bitmask, falling back to 'string'."""
        masks = [mask for mask in partial_masks if mask is not None]
        for bit, type_name in enumerate(self.types):
            if masks and all(mask >> bit & 1 for mask in masks):
                return type_name
        return "string"

    def common(self, *type_names: str) -> str:
        """Return the first type that all of the given inferred types can be widened to."""
        masks = {compatible[0]: self._mask(compatible) for _, compatible in self.shapes}
        return self.choose(masks.get(type_name, 0) for type_name in type_names)

    def _mask(self, type_names: Iterable[str]) -> int:
        return sum(1 << self.types.index(type_name) for type_name in type_names)


# Inference for files: any numeric string is treated as a number, even if zero-padded.
FILE_TYPES = TypeInferrer(
    types=("bigint", "double", "boolean", "date", "timestamp"),
    shapes=(
        (_INTEGER, ("bigint", "double")),
        (_NUMBER, ("double",)),
        (_BOOLEAN, ("boolean",)),
        (_DATE, ("date", "timestamp")),
        (_PLAIN_TIMESTAMP, ("timestamp",)),
    ),
)

# Patterns for common values of each type above that are known to be valid without a trial cast.
_ALWAYS_VALID_DATE = r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
SAFE_CAST_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
    "boolean": _BOOLEAN,
    "date": _ALWAYS_VALID_DATE,
    "timestamp": _ALWAYS_VALID_DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

# Inference for stored strings: casts must not drop leading zeros or exceed a double's
# 15 digits of precision.
LOSSLESS_TYPES = TypeInferrer(
    types=("boolean", "int", "bigint", "double", "date", "timestamp"),
    shapes=(
        (r"[+-]?(0|[1-9][0-9]{0,9})", ("int", "bigint", "double")),
        (r"[+-]?[1-9][0-9]{0,14}", ("bigint", "double")),
        (r"[+-]?[1-9][0-9]{0,18}", ("bigint",)),
        (r"[+-]?(?=.{2,16}\z)(0|[1-9][0-9]*+)?\.[0-9]*+", ("double",)),
        (_BOOLEAN, ("boolean",)),
        (_DATE, ("date", "timestamp")),
        (_PLAIN_TIMESTAMP, ("timestamp",)),
    ),
)
