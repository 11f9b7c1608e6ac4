"""Expression helpers for columns whose names and types are only known at runtime."""

import json
import operator
from collections.abc import Collection, Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots, spaces or backticks."""
    return col(quoted(name))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of any size as a single expression that Catalyst constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(list(conditions), operator.and_, empty=True)


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(list(conditions), operator.or_, empty=False)


def _reduce_balanced(conditions: list[Column], op, empty: bool) -> Column:
    """Combine conditions in a balanced tree, as chaining a thousand overflows the analyzer's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(empty)
    mid = len(conditions) // 2
    return op(
        _reduce_balanced(conditions[:mid], op, empty),
        _reduce_balanced(conditions[mid:], op, empty),
    )


def null_safe_isin(value: Column, choices: Collection) -> Column:
    """Like ``isin``, but None in ``choices`` matches null and the result is never null."""
    non_null_match = value.isNotNull() & value.isin(
        [choice for choice in choices if choice is not None]
    )
    return non_null_match | value.isNull() if None in choices else non_null_match


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters and joins do not re-evaluate it.

    Catalyst pushes predicates below a projection by inlining the projected expressions, which
    multiplies the cost of parsing. It does not push them below a generator.
    """
    return explode(array(value))


def utc_time(moment: datetime | None = None) -> Column:
    """Return ``moment`` (default: now) as a UTC ``timestamp_ntz`` in any session time zone."""
    moment = moment or datetime.now(UTC)
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort, group and compare values of this type."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make ``value`` sortable and hashable: convert maps to sorted entries and variants to JSON."""
    if is_orderable(data_type):
        return value
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        converted_map = transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return sort_array(map_entries(converted_map))
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return when(value.isNotNull(), struct(*fields))


def comparable_columns(schema: StructType, column_names: Iterable[str]) -> list[Column]:
    """Apply :func:`to_comparable` to the given columns, matched to ``schema`` ignoring case."""
    types = {field.name.lower(): field.dataType for field in schema}
    return [
        to_comparable(column(name), types.get(name.lower(), DataType()))
        for name in column_names
    ]
