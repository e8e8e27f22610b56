"""Schema evolution limited to adding columns and widening types.

Every widening is lossless and natively supported by Spark's Parquet reader, so existing files never need to be
rewritten. The result does not depend on the order in which schemas are merged.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Decimal precision that the Parquet reader requires for each integer type, ordered from narrowest to widest.
_INTEGER_DIGITS = {ByteType(): 10, ShortType(): 10, IntegerType(): 10, LongType(): 20}
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}
_MAX_DECIMAL_DIGITS = 38


class SchemaConflict(ValueError):
    """Raised when a column's types have no lossless common type."""


class ColumnChange(NamedTuple):
    """One column of a schema diff.

    `change` is `added`, `missing`, `widened`, `kept` or `conflict`. `new_type` is `None` for a conflict.
    """

    name: str
    change: str
    stored_type: DataType | None
    offered_type: DataType | None
    new_type: DataType | None


def diff_schemas(
    stored_schema: StructType, incoming_schema: StructType
) -> list[ColumnChange]:
    """Return how each column changes when `incoming_schema` is merged into `stored_schema`. Names are lowercased."""
    old, new = (
        {field.name.lower(): field.dataType for field in merge_schemas([schema])}
        for schema in (stored_schema, incoming_schema)
    )

    def classify_change(name: str) -> tuple[str, DataType | None]:
        if name not in old:
            return "added", new[name]
        if name not in new:
            return "missing", old[name]
        try:
            widened_type = widen_type(old[name], new[name], name)
        except SchemaConflict:
            return "conflict", None
        return "kept" if widened_type == old[name] else "widened", widened_type

    changes = {name: classify_change(name) for name in old | new}
    return [
        ColumnChange(name, change, old.get(name), new.get(name), dtype)
        for name, (change, dtype) in changes.items()
    ]


def merge_schemas(schemas: Iterable[StructType], column_prefix: str = "") -> StructType:
    """Return the union of the schemas' columns, made nullable and widened to a common type.

    Names are matched case-insensitively and keep their first-seen casing.
    """
    fields: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing_field = fields.get(field.name.lower(), field)
        widened_type = widen_type(
            existing_field.dataType, field.dataType, column_prefix + existing_field.name
        )
        fields[field.name.lower()] = StructField(existing_field.name, widened_type)
    return StructType(list(fields.values()))


def widen_type(left: DataType, right: DataType, column_name: str) -> DataType:
    """Return the narrowest type that holds both types losslessly. Nested types are widened recursively."""
    match left, right:
        case StructType(), StructType():
            return merge_schemas([left, right], f"{column_name}.")
        case ArrayType(), ArrayType():
            return ArrayType(
                widen_type(left.elementType, right.elementType, column_name)
            )
        case MapType(), MapType():
            key_type = widen_type(left.keyType, right.keyType, column_name)
            return MapType(
                key_type, widen_type(left.valueType, right.valueType, column_name)
            )

    non_null_types = {left, right} - {NullType()}
    if len(non_null_types) <= 1:
        return next(iter(non_null_types), left)
    if non_null_types <= _INTEGER_DIGITS.keys():
        return max(non_null_types, key=list(_INTEGER_DIGITS).index)
    if non_null_types <= _EXACT_AS_DOUBLE:
        return DoubleType()
    if non_null_types == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    decimal_types = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in non_null_types
    ]
    if all(isinstance(dtype, DecimalType) for dtype in decimal_types):
        scale = max(dtype.scale for dtype in decimal_types)
        precision = (
            max(dtype.precision - dtype.scale for dtype in decimal_types) + scale
        )
        if precision <= _MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    raise SchemaConflict(
        f"No type holds column {column_name} as both {left.simpleString()} and {right.simpleString()}."
    )
