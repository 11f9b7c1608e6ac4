"""Schema evolution for tables whose incoming data contains new fields."""

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def widen_schema[Known: DataType](existing: Known, incoming: DataType) -> Known:
    """Return ``existing`` with new fields from ``incoming`` appended at any nesting level.

    Field names are matched case-insensitively. Existing fields keep their type and position,
    so previously written files remain readable.
    """
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            widen_schema(existing.elementType, incoming.elementType),
            existing.containsNull,
        )
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        return existing
    unmatched_fields = {field.name.lower(): field for field in incoming}
    merged_fields = [
        StructField(
            field.name,
            widen_schema(
                field.dataType, unmatched_fields.pop(field.name.lower(), field).dataType
            ),
            field.nullable,
            field.metadata,
        )
        for field in existing
    ]
    new_fields = [
        StructField(field.name, field.dataType) for field in unmatched_fields.values()
    ]
    return StructType(merged_fields + new_fields)
