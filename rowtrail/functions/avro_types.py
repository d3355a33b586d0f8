"""Parse Avro schemas into type trees and map them to Spark types."""

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Spark type for each scalar Avro type. Date and time logical types keep their underlying numeric value.
SCALAR_TYPES = {
    "null": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "fixed": BinaryType(),
    "enum": StringType(),
}
MAX_DECIMAL_PRECISION = 38


class UnsupportedSchema(ValueError):
    """Raised for a valid Avro schema that is recursive or whose decoded size is unbounded."""


@dataclass(frozen=True)
class AvroType:
    """A node in an Avro schema tree.

    ``children`` holds a record's field types, a union's branches, or the single item type of an array or map.
    ``names`` holds a record's field names or an enum's symbols. ``decimal`` is a (precision, scale) pair.
    ``defaults`` holds a record's field defaults.
    """

    kind: str
    children: tuple["AvroType", ...] = ()
    names: tuple[str, ...] = ()
    size: int = 0
    decimal: tuple[int, int] | None = None
    defaults: dict[str, Any] = field(default_factory=dict)

    @property
    def fields(self) -> list[tuple[str, "AvroType"]]:
        return list(zip(self.names, self.children))

    @property
    def takes_no_bytes(self) -> bool:
        if self.kind == "record":
            return all(child.takes_no_bytes for child in self.children)
        return self.kind == "null" or (self.kind == "fixed" and self.size == 0)


def load_schema(schema_json: str) -> AvroType:
    """Parse an Avro schema from JSON, resolving named type references to their definitions."""
    return _parse_type(json.loads(schema_json), "", {})


def _parse_type(
    spec: Any, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(spec, list):
        return AvroType(
            "union",
            tuple(_parse_type(branch, namespace, named_types) for branch in spec),
        )
    if isinstance(spec, str):
        return (
            AvroType(spec)
            if spec in SCALAR_TYPES
            else _resolve_named_type(spec, namespace, named_types)
        )
    kind = spec["type"]
    if kind in ("record", "error", "enum", "fixed"):
        return _define_named_type(spec, namespace, named_types)
    if kind in ("array", "map"):
        item_type = _parse_type(
            spec["items" if kind == "array" else "values"], namespace, named_types
        )
        if kind == "array" and item_type.takes_no_bytes:
            raise UnsupportedSchema(
                "an array of items that take no bytes has no size limit"
            )
        return AvroType(kind, (item_type,))
    if kind == "bytes":
        return AvroType(kind, decimal=_parse_decimal_spec(spec))
    return _parse_type(kind, namespace, named_types)


def _resolve_named_type(
    name: str, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    node = named_types.get(f"{namespace}.{name}") or named_types.get(name)
    if node is None:
        raise UnsupportedSchema(f"type {name} contains itself or is not defined")
    return node


def _define_named_type(
    spec: dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    qualifier, _, name = spec["name"].rpartition(".")
    namespace = qualifier or spec.get("namespace", namespace) or ""
    if spec["type"] == "enum":
        node = AvroType("enum", names=tuple(spec["symbols"]))
    elif spec["type"] == "fixed":
        node = AvroType("fixed", size=spec["size"], decimal=_parse_decimal_spec(spec))
    else:
        node = AvroType(
            "record",
            children=tuple(
                _parse_type(field_spec["type"], namespace, named_types)
                for field_spec in spec["fields"]
            ),
            names=tuple(field_spec["name"] for field_spec in spec["fields"]),
            defaults={
                field_spec["name"]: field_spec["default"]
                for field_spec in spec["fields"]
                if "default" in field_spec
            },
        )
    named_types[f"{namespace}.{name}" if namespace else name] = node
    return node


def _parse_decimal_spec(spec: dict) -> tuple[int, int] | None:
    is_decimal = spec.get("logicalType") == "decimal" and "precision" in spec
    return (spec["precision"], spec.get("scale", 0)) if is_decimal else None


def spark_type(node: AvroType) -> DataType:
    """Convert an Avro type to a fully nullable Spark type. Unions with multiple non-null branches map to string."""
    if node.decimal:
        return (
            DecimalType(*node.decimal)
            if node.decimal[0] <= MAX_DECIMAL_PRECISION
            else StringType()
        )
    if node.kind == "record":
        return StructType(
            [StructField(name, spark_type(child)) for name, child in node.fields]
        )
    if node.kind == "array":
        return ArrayType(spark_type(node.children[0]))
    if node.kind == "map":
        return MapType(StringType(), spark_type(node.children[0]))
    if node.kind == "union":
        branches = [child for child in node.children if child.kind != "null"]
        return spark_type(branches[0]) if len(branches) == 1 else StringType()
    return SCALAR_TYPES[node.kind]
