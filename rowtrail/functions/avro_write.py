"""Avro binary encoding as Spark SQL expressions, so that rows are encoded without leaving the JVM.

Each encoder takes a SQL expression for a value and returns a SQL expression for its bytes. The result is null if the
value violates the schema, and ``concat`` propagates that null to the whole record.
"""

import json
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from rowtrail.functions.avro_types import AvroType, spark_type

# The Spark types that can be written as each Avro type.
ACCEPTED_TYPES = {
    "boolean": (BooleanType,),
    "int": (IntegralType,),
    "long": (IntegralType,),
    "float": (IntegralType, FloatType, DoubleType),
    "double": (IntegralType, FloatType, DoubleType),
    "bytes": (BinaryType,),
    "string": (StringType,),
    "fixed": (BinaryType,),
    "enum": (StringType,),
    "array": (ArrayType,),
    "map": (MapType,),
    "record": (StructType,),
}
NO_BYTES, UNFIT = "X''", "CAST(NULL AS BINARY)"


def build_encode_sql(
    avro_type: AvroType, value: str, data_type: DataType, depth: int = 0
) -> str:
    """Build SQL that encodes ``value`` as ``avro_type``. Raises TypeError if its ``data_type`` is incompatible."""
    if avro_type.kind == "null":
        return f"IF({value} IS NULL, {NO_BYTES}, NULL)"
    if avro_type.kind == "union":
        return _union(avro_type, value, data_type, depth)
    if isinstance(data_type, NullType):
        return UNFIT
    if not _is_compatible_type(avro_type, data_type):
        raise TypeError(
            f"{value} is {data_type.simpleString()}, which cannot be written as Avro {avro_type.kind}"
        )
    if avro_type.kind == "record":
        encoded_fields = [
            build_encode_sql(
                child, *_resolve_field(avro_type, name, value, data_type), depth
            )
            for name, child in avro_type.fields
        ]
        return f"concat({', '.join([f'IF({value} IS NULL, NULL, {NO_BYTES})', *encoded_fields])})"
    if avro_type.kind in ("array", "map"):
        return _collection(avro_type, value, data_type, depth)
    if isinstance(data_type, DecimalType):
        value = _decimal_bytes_sql(avro_type, value)
    return _scalar(avro_type, value)


def build_validation_sql(
    avro_type: AvroType, value: str, data_type: DataType, path: str
) -> str:
    """Build SQL that returns the path of the first field of ``value`` that violates the schema, or null if valid."""
    record = (
        _resolve_union_branch(avro_type, data_type)[1]
        if avro_type.kind == "union" and isinstance(data_type, StructType)
        else avro_type
    )
    value_check = (
        f"IF({build_encode_sql(avro_type, value, data_type)} IS NULL, '{path}', NULL)"
    )
    if record.kind != "record" or not isinstance(data_type, StructType):
        return value_check
    field_checks = [
        build_validation_sql(
            child, *_resolve_field(record, name, value, data_type), f"{path}.{name}"
        )
        for name, child in record.fields
    ]
    null_check = (
        f"IF({build_encode_sql(avro_type, 'NULL', NullType())} IS NULL, '{path}', NULL)"
    )
    return f"IF({value} IS NULL, {null_check}, coalesce({', '.join([*field_checks, 'NULL'])}))"


def _is_compatible_type(avro_type: AvroType, data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return avro_type.decimal is not None
    return isinstance(data_type, ACCEPTED_TYPES.get(avro_type.kind, ()))


def _resolve_field(
    record: AvroType, name: str, value: str, struct_type: StructType
) -> tuple[str, DataType]:
    """Return the SQL and Spark type of the named struct field, falling back to the Avro default if it is missing."""
    if name in struct_type.names:
        return f"{value}.`{name}`", struct_type[name].dataType
    if name not in record.defaults:
        raise TypeError(f"field {name} has no column and no default")
    return _default_value_sql(dict(record.fields)[name], record.defaults[name])


def _default_value_sql(avro_type: AvroType, default: Any) -> tuple[str, DataType]:
    if default is None:
        return "NULL", NullType()
    if avro_type.kind == "union":
        return _default_value_sql(
            next(child for child in avro_type.children if child.kind != "null"), default
        )
    if avro_type.kind in ("bytes", "fixed"):
        return f"X'{default.encode('latin-1').hex()}'", BinaryType()
    wrapper_schema = StructType([StructField("value", spark_type(avro_type))])
    json_hex = json.dumps({"value": default}).encode().hex()
    return (
        f"from_json(CAST(X'{json_hex}' AS STRING), '{wrapper_schema.simpleString()}').value",
        wrapper_schema[0].dataType,
    )


def _resolve_union_branch(union: AvroType, data_type: DataType) -> tuple[int, AvroType]:
    """Return the index and type of the branch that matches ``data_type`` exactly, else the first compatible one."""
    compatible_branches = [
        (index, child)
        for index, child in enumerate(union.children)
        if _is_compatible_type(child, data_type)
    ]
    if not compatible_branches:
        raise TypeError(f"no branch of the union takes {data_type.simpleString()}")
    return min(
        compatible_branches, key=lambda branch: spark_type(branch[1]) != data_type
    )


def _union(avro_type: AvroType, value: str, data_type: DataType, depth: int) -> str:
    branch_kinds = [child.kind for child in avro_type.children]
    null_sql = (
        _varint_literal_sql(branch_kinds.index("null"))
        if "null" in branch_kinds
        else UNFIT
    )
    if isinstance(data_type, NullType):
        return null_sql
    index, branch = _resolve_union_branch(avro_type, data_type)
    return f"IF({value} IS NULL, {null_sql}, concat({_varint_literal_sql(index)}, {build_encode_sql(branch, value, data_type, depth)}))"


def _collection(
    avro_type: AvroType, value: str, data_type: DataType, depth: int
) -> str:
    """Encode an array or map as one block plus a terminator. Invalid items become '?', so ``unhex`` returns null."""
    item = f"item{depth}"
    if avro_type.kind == "array":
        items = value
        encoded_item = build_encode_sql(
            avro_type.children[0], item, data_type.elementType, depth + 1
        )
    else:
        encoded_key = build_encode_sql(
            AvroType("string"), f"{item}.key", data_type.keyType
        )
        encoded_value = build_encode_sql(
            avro_type.children[0], f"{item}.value", data_type.valueType, depth + 1
        )
        items = f"map_entries({value})"
        encoded_item = f"concat({encoded_key}, {encoded_value})"
    block = (
        f"unhex(array_join(transform({items}, {item} -> hex({encoded_item})), '', '?'))"
    )
    return f"IF(array_size({items}) = 0, X'00', concat({_length_prefix_sql(f'array_size({items})')}, {block}, X'00'))"


def _scalar(avro_type: AvroType, value: str) -> str:
    match avro_type.kind:
        case "boolean":
            return f"CASE WHEN {value} THEN X'01' WHEN NOT {value} THEN X'00' END"
        case "int":
            return _varint_sql(f"CAST(try_cast({value} AS INT) AS BIGINT)", 5)
        case "long":
            return _varint_sql(f"CAST({value} AS BIGINT)", 10)
        case "float":
            return _ieee754_bytes_sql(
                f"CAST({value} AS FLOAT)", "'java.lang.Float', 'floatToIntBits'", 4
            )
        case "double":
            return _ieee754_bytes_sql(
                f"CAST({value} AS DOUBLE)", "'java.lang.Double', 'doubleToLongBits'", 8
            )
        case "enum":
            cases = (
                f"WHEN '{symbol}' THEN {_varint_literal_sql(index)}"
                for index, symbol in enumerate(avro_type.names)
            )
            return f"CASE {value} {' '.join(cases)} END"
        case "fixed":
            return f"IF(octet_length({value}) = {avro_type.size}, {value}, NULL)"
    return f"concat({_length_prefix_sql(f'octet_length({value})')}, CAST({value} AS BINARY))"


def _varint_literal_sql(value: int) -> str:
    return f"X'{2 * value:02x}'" if value < 64 else _length_prefix_sql(str(value))


def _length_prefix_sql(length: str) -> str:
    """Encode a length as a varint. Nearly all lengths fit in one byte, so larger ones use a compact but slower loop."""
    remaining_bits = f"shiftright(2L * {length}, 7 * place)"
    merge_lambda = f"(done, place) -> IF({remaining_bits} = 0, done, concat(done, unhex(hex(least({remaining_bits}, {remaining_bits} & 127 | 128)))))"
    return f"IF({length} < 64, unhex(hex(2 * {length})), aggregate(array(0, 1, 2, 3, 4), {NO_BYTES}, {merge_lambda}))"


def _varint_sql(value: str, max_bytes: int) -> str:
    """Encode a zigzag varint: seven bits per byte, lowest first, with a continuation bit on all but the last byte.

    Bytes are packed five at a time into a long, after a sentinel 1 bit that stops ``hex`` from dropping leading zeros.
    """
    zigzag = f"(shiftleft({value}, 1) ^ shiftright({value}, 63))"
    n_bytes = f"CAST((octet_length(bin({zigzag})) + 6) DIV 7 AS INT)"
    words = []
    for start in range(0, max_bytes, 5):
        shifts = {index: 8 * (start + 4 - index) for index in range(start, start + 5)}
        bit_groups = [
            f"shiftleft(shiftrightunsigned({zigzag}, {7 * index}) & 127, {shift})"
            for index, shift in shifts.items()
        ]
        continuation_masks = [
            sum(128 << shift for index, shift in shifts.items() if index < last)
            for last in range(max_bytes)
        ]
        flags = f"element_at(array({', '.join(str(1 << 40 | mask) for mask in continuation_masks)}), {n_bytes})"
        words.append(f"substring(unhex(hex({' | '.join([flags, *bit_groups])})), 2)")
    return f"substring(concat({', '.join(words)}), 1, {n_bytes})"


def _ieee754_bytes_sql(value: str, to_bits_method: str, n_bytes: int) -> str:
    bits = f"CAST(java_method({to_bits_method}, {value}) AS BIGINT)"
    little_endian = ", ".join(
        f"unhex(hex(shiftright(bits, {8 * index}) & 255))" for index in range(n_bytes)
    )
    return f"IF({value} IS NULL, NULL, transform(array({bits}), bits -> concat({little_endian}))[0])"


def _decimal_bytes_sql(avro_type: AvroType, value: str) -> str:
    """Encode a decimal's unscaled value as big-endian two's complement, resized from 16 bytes to the required size."""
    precision, scale = avro_type.decimal
    rescaled = f"try_cast({value} AS DECIMAL({precision}, {scale}))"
    unscaled = f"CAST(replace(CAST({rescaled} AS STRING), '.', '') AS DECIMAL(38, 0))"
    high = f"hex({unscaled} DIV {2**64} - IF({unscaled} % {2**64} < 0, 1, 0))"
    low = f"conv(CAST(pmod({unscaled}, {2**64}) AS STRING), 10, 16)"
    hex_digits = f"concat(lpad({high}, 16, '0'), lpad({low}, 16, '0'))"
    if avro_type.kind == "fixed":
        return f"unhex(right(concat(repeat(IF({rescaled} < 0, 'FF', '00'), {avro_type.size}), {hex_digits}), {2 * avro_type.size}))"
    return (
        f"unhex(regexp_replace({hex_digits}, '^(00(?=[0-7]))+|^(FF(?=[89A-F]))+', ''))"
    )
