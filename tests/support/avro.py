"""Reference Avro reader and writer that process one value at a time and share no code with the library."""

import io
import json
import struct
from decimal import MAX_PREC, Context, Decimal

EXACT_DECIMAL_CONTEXT = Context(prec=MAX_PREC)


class MalformedBodyError(Exception):
    pass


def resolve_schema(schema, named_types=None):
    """Normalize a parsed schema so every type is a dict or list, resolving named type references."""
    named_types = {} if named_types is None else named_types
    if isinstance(schema, list):
        return [resolve_schema(branch, named_types) for branch in schema]
    if isinstance(schema, str):
        return named_types.get(schema.split(".")[-1], {"type": schema})
    node = dict(schema)
    if "name" in node:
        named_types[node["name"].split(".")[-1]] = node
    if "fields" in node:
        node["fields"] = [
            {**field, "type": resolve_schema(field["type"], named_types)}
            for field in node["fields"]
        ]
    for key in {"items", "values"} & node.keys():
        node[key] = resolve_schema(node[key], named_types)
    return node


def take(stream, size):
    data = stream.read(size) if 0 <= size < 2**31 else None
    if data is None or len(data) < size:
        raise MalformedBodyError
    return data


def read_long(stream):
    zigzag = 0
    for shift in range(0, 70, 7):
        byte = take(stream, 1)[0]
        zigzag = (zigzag | (byte & 127) << shift) % 2**64
        if byte < 128:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise MalformedBodyError


def read_choice(stream, choices):
    index = read_long(stream)
    if not 0 <= index < len(choices):
        raise MalformedBodyError
    return choices[index]


def read_blocks(stream, read_item):
    items = []
    while count := read_long(stream):
        if count < 0:
            read_long(stream)
        items += [read_item() for _ in range(abs(count))]
    return items


def read(stream, node):
    if isinstance(node, list):
        return read(stream, read_choice(stream, node))
    match node["type"]:
        case "null":
            return None
        case "boolean":
            return take(stream, 1) != b"\0"
        case "int" | "long":
            return read_long(stream)
        case "float":
            return struct.unpack("<f", take(stream, 4))[0]
        case "double":
            return struct.unpack("<d", take(stream, 8))[0]
        case "enum":
            return read_choice(stream, node["symbols"])
        case "record":
            return {
                field["name"]: read(stream, field["type"]) for field in node["fields"]
            }
        case "array":
            return read_blocks(stream, lambda: read(stream, node["items"]))
        case "map":
            return dict(
                read_blocks(
                    stream,
                    lambda: (
                        read(stream, {"type": "string"}),
                        read(stream, node["values"]),
                    ),
                )
            )
    data = take(stream, node["size"] if node["type"] == "fixed" else read_long(stream))
    if node.get("logicalType") == "decimal":
        return Decimal(int.from_bytes(data, "big", signed=True)).scaleb(
            -node.get("scale", 0), EXACT_DECIMAL_CONTEXT
        )
    try:
        return data.decode() if node["type"] == "string" else data
    except UnicodeDecodeError:
        raise MalformedBodyError from None


def decode_message(message, schemas):
    """Decode a framed message into (status, schema ID, record) using resolved schemas keyed by ID."""
    if not message:
        return "tombstone", None, None
    if len(message) < 5:
        return "too_short", None, None
    if message[0]:
        return "bad_magic", None, None
    schema_id = int.from_bytes(message[1:5], "big")
    if schema_id not in schemas:
        return "unknown_schema", schema_id, None
    try:
        return "ok", schema_id, read(io.BytesIO(message[5:]), schemas[schema_id])
    except MalformedBodyError:
        return "bad_payload", schema_id, None


def write_long(number):
    zigzag, data = (number << 1) ^ (number >> 63), b""
    while zigzag > 127:
        zigzag, data = zigzag >> 7, data + bytes([zigzag & 127 | 128])
    return data + bytes([zigzag])


PYTHON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "int": int,
    "long": int,
    "float": float,
    "double": float,
    "string": str,
    "enum": str,
    "bytes": bytes,
    "fixed": bytes,
    "array": list,
    "map": dict,
    "record": dict,
}


def matches_type(value, node):
    return type(value) is (
        Decimal if node.get("logicalType") == "decimal" else PYTHON_TYPES[node["type"]]
    )


def write_blocks(items, block_size):
    """Write one block, or blocks of ``block_size`` items, each prefixed with a negative count and its byte size."""
    if not block_size:
        return (write_long(len(items)) + b"".join(items) if items else b"") + b"\0"
    blocks = [
        items[start : start + block_size] for start in range(0, len(items), block_size)
    ]
    return (
        b"".join(
            write_long(-len(b)) + write_long(sum(map(len, b))) + b"".join(b)
            for b in blocks
        )
        + b"\0"
    )


def write(value, node, block_size=0):
    """Encode a value as Avro, raising ValueError if it does not match the schema."""
    if isinstance(node, list):
        index = [matches_type(value, branch) for branch in node].index(True)
        return write_long(index) + write(value, node[index], block_size)
    if not matches_type(value, node):
        raise ValueError(f"{value!r} is no {node['type']}")
    match node["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return write_long(value)
        case "float" | "double":
            return struct.pack("<" + node["type"][0], value)
        case "enum":
            return write_long(node["symbols"].index(value))
        case "record":
            parts = (
                (value.get(field["name"], field.get("default")), field["type"])
                for field in node["fields"]
            )
            return b"".join(write(*part, block_size) for part in parts)
        case "array":
            return write_blocks(
                [write(item, node["items"], block_size) for item in value], block_size
            )
        case "map":
            entries = [
                write(k, {"type": "string"}) + write(v, node["values"], block_size)
                for k, v in value.items()
            ]
            return write_blocks(entries, block_size)
    if isinstance(value, Decimal):
        unscaled = int(value.scaleb(node.get("scale", 0), EXACT_DECIMAL_CONTEXT))
        value = unscaled.to_bytes(
            node.get("size", (unscaled + (unscaled < 0)).bit_length() // 8 + 1),
            "big",
            signed=True,
        )
    data = value.encode() if isinstance(value, str) else value
    return data if node["type"] == "fixed" else write_long(len(data)) + data


def frame_message(schema_id, body):
    return b"\0" + schema_id.to_bytes(4, "big") + body


def as_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{as_json(name)}:{as_json(item)}" for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, float) and value - value == 0:
        fixed_point = format(Decimal(repr(value)), "f")
        return fixed_point if "." in fixed_point else fixed_point + ".0"
    return json.dumps(
        value.hex() if isinstance(value, bytes) else value, ensure_ascii=False
    )


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return value.hex() if isinstance(value, bytes) else as_json(value)
