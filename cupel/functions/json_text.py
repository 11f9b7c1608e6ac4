"""Inspect JSON with an unknown schema using Spark's variant type.

Variants preserve each value's type, which distinguishes 7 from "7", and sort object keys, which
gives every record a canonical serialization.
"""

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    map_values,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    str_to_map,
    struct,
    substr,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cupel.functions.columns import any_of

# Spark's parsers ignore content after the first value, so input is parsed as [text, sentinel].
# The sentinel is unguessable, so it is the second element only if the text is exactly one value.
_SENTINEL = secrets.token_hex(8)
_SENTINEL_SUFFIX = f',"{_SENTINEL}"]'

_VALUE_END = r"\s*+[,}\]]"
_CANONICAL_NUMBER = r"(?!-0[^.])-?[0-9]{1,18}+(?:\.(?!0{6})[0-9]{0,17}[1-9])?"


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit("\n" + _SENTINEL_SUFFIX))


def _strip_sentinel(serialized: Column) -> Column:
    size = octet_length(serialized) - len("[" + _SENTINEL_SUFFIX)
    return substr(serialized.cast("binary"), lit(2), size).cast("string")


def looks_like_object(text: Column) -> Column:
    return text.startswith("{") | text.rlike(r"\A\s*+\{")


def parse(text: Column) -> Column:
    """Parse a candidate JSON object into the sentinel-wrapped variant used here as ``parsed``."""
    return try_parse_json(when(looks_like_object(text), _wrap_with_sentinel(text)))


def is_single_object(parsed: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_SENTINEL)


def to_struct(parsed: Column, schema: StructType) -> Column:
    """Cast the object to a struct. Fields that do not match ``schema`` are dropped or null."""
    return parsed.try_cast(ArrayType(schema))[0]


def canonicalize(serialized: Column) -> Column:
    """Return all parsed content from ``to_json(parsed)``, with sorted keys and no null fields."""
    null_field = r'"[^"\\]*+":null,?'
    without_nulls = regexp_replace(
        serialized, rf",(?:{null_field})++(?=\}})|{null_field}", ""
    )
    cleaned = when(serialized.contains(":null"), without_nulls).otherwise(serialized)
    return when(serialized.endswith(_SENTINEL_SUFFIX), _strip_sentinel(cleaned))


def matches_canonical_json(string_values: Column, canonical_json: Column) -> Column:
    """Return whether ``string_values`` serializes to ``canonical_json``, ignoring quotes."""
    serialized = to_json(string_values, {"ignoreNullFields": "true"})
    quote = lit('"')
    return replace(serialized, quote) == replace(canonical_json, quote)


def has_rewritten_number(text: Column) -> Column:
    """Return whether ``text`` may contain a number that Spark reformats, such as 1.50 or 1e3."""
    number = rf"[-0-9][-+.eE0-9]*+{_VALUE_END}"
    return text.rlike(rf"[:,\[]\s*+(?={number})(?!{_CANONICAL_NUMBER}{_VALUE_END})")


def member_is_string(parsed: Column, name: str) -> Column:
    member = to_struct(parsed, StructType([StructField(name, VariantType())]))[name]
    return schema_of_variant(member) == "STRING"


def is_quoted_type(data_type: DataType) -> bool | None:
    """Return whether values of a scalar type are quoted in JSON, or None for non-scalar types."""
    if not isinstance(to_string_schema(data_type), StringType):
        return None
    return not isinstance(data_type, NumericType | BooleanType)


def _normalize_lenient_json(text: Column, enabled_options: Collection[str]) -> Column:
    defaults = {"allowsinglequotes": "false", "allownonnumericnumbers": "false"}
    return to_json(
        from_json(
            text, "array<variant>", defaults | dict.fromkeys(enabled_options, "true")
        )
    )


def standardize_json(text: Column, enabled_options: Collection[str]) -> Column:
    """Rewrite a value that Spark can parse with ``enabled_options`` as standard JSON, with numbers
    in their shortest form. Any other input is returned unchanged."""
    normalized = regexp_extract(
        _normalize_lenient_json(_wrap_with_sentinel(text), enabled_options),
        rf'(?s)\[(.*),"{_SENTINEL}"',
        1,
    )
    return coalesce(nullif(normalized, lit("")), text)


def is_only_comment(text: Column, enabled_options: Collection[str]) -> Column:
    normalized = _normalize_lenient_json(
        concat(text, lit(f'\n["{_SENTINEL}"]')), enabled_options
    )
    return text.rlike(r"\A\s*+/") & normalized.eqNullSafe(f'["{_SENTINEL}"]')


def merge_objects(*objects: Column) -> Column:
    """Concatenate the fields of compact JSON objects into one object, skipping null inputs."""
    fields = [nullif(regexp_replace(o, r"\A\{|\}\z", ""), lit("")) for o in objects]
    return concat(lit("{"), concat_ws(",", *fields), lit("}"))


def kind(value: Column) -> Column:
    """Return a variant's type: 'object', 'array', 'string', 'boolean', 'bigint' or 'double'.

    Null values yield null.
    """
    scalar_types = str_to_map(
        lit("STR:string,BOO:boolean,BIG:bigint,DEC:double,DOU:double")
    )
    return (
        when(value.try_cast("map<string, variant>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(
            try_element_at(scalar_types, substring(schema_of_variant(value), 1, 3))
        )
    )


def to_string_schema(data_type: DataType) -> DataType:
    """Recursively replace scalar types with strings, and lowercase and sort struct field names."""
    if isinstance(data_type, StructType):
        fields = {
            field.name.lower(): to_string_schema(field.dataType) for field in data_type
        }
        return StructType([StructField(name, fields[name]) for name in sorted(fields)])
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), to_string_schema(data_type.valueType))
    return data_type if isinstance(data_type, VariantType) else StringType()


def convert(
    string_values: Column,
    data_type: DataType,
    cast_scalar: Callable[[Column, DataType], Column],
) -> Column:
    """Convert a value from its string schema to ``data_type``, using ``cast_scalar`` on scalars."""
    if data_type == to_string_schema(data_type):
        return string_values
    if isinstance(data_type, StructType):
        fields = [
            convert(string_values[f.name.lower()], f.dataType, cast_scalar).alias(
                f.name
            )
            for f in data_type
        ]
        return when(string_values.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            string_values,
            lambda item: convert(item, data_type.elementType, cast_scalar),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            string_values,
            lambda _, item: convert(item, data_type.valueType, cast_scalar),
        )
    return cast_scalar(string_values, data_type)


def has_cast_failure(
    string_values: Column, converted: Column, data_type: DataType
) -> Column:
    """Return whether :func:`convert` turned any non-null scalar into null."""
    if data_type == to_string_schema(data_type):
        return lit(False)
    if isinstance(data_type, StructType):
        return any_of(
            has_cast_failure(
                string_values[f.name.lower()], converted[f.name], f.dataType
            )
            for f in data_type
        )
    if isinstance(data_type, MapType):
        array_type = ArrayType(data_type.valueType)
        return has_cast_failure(
            map_values(string_values), map_values(converted), array_type
        )
    if isinstance(data_type, ArrayType):
        failure_flags = zip_with(
            string_values,
            converted,
            lambda a, b: has_cast_failure(a, b, data_type.elementType),
        )
        return coalesce(array_contains(failure_flags, True), lit(False))
    return string_values.isNotNull() & converted.isNull()
