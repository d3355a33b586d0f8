"""Find the byte offsets of items in a large Avro array or map so they can be decoded as a single column."""

from rowtrail.functions.avro_types import AvroType

FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
MAP_KEY = AvroType("string")


def get_entry_type(collection_type: AvroType) -> AvroType:
    """Return the wire type of one entry: the item type for an array, or a key-value record for a map."""
    (item_type,) = collection_type.children
    return (
        AvroType("record", (MAP_KEY, item_type), ("key", "value"))
        if collection_type.kind == "map"
        else item_type
    )


def find_item_offsets(
    entry_type: AvroType, data: memoryview, offset: int, remaining: int = 0
) -> tuple[list[int], int]:
    """Scan a collection from ``offset``, with ``remaining`` items left in the current block.

    Returns the interleaved start and end offsets of all items, and the offset just past the collection. Raises
    IndexError if a length or union branch index is invalid, or if ``data`` is truncated.
    """
    item_offsets = []
    while remaining <= len(data) - offset:
        for _ in range(remaining):
            start = offset
            offset = _skip_value(entry_type, data, offset)
            item_offsets += start, offset
        count, offset = _number(data, offset)
        if not count:
            return item_offsets, offset
        if count < 0:
            _block_bytes, offset = _number(data, offset)
        remaining = abs(count)
    raise IndexError(remaining)


def _skip_value(node: AvroType, data: memoryview, offset: int) -> int:
    kind = node.kind
    if kind in ("string", "bytes", "union"):
        prefix, offset = _number(data, offset)
        if prefix < 0:
            raise IndexError(prefix)
        return (
            _skip_value(node.children[prefix], data, offset)
            if kind == "union"
            else offset + prefix
        )
    if kind in ("int", "long", "enum"):
        return _number(data, offset)[1]
    if kind in ("array", "map"):
        return find_item_offsets(get_entry_type(node), data, offset)[1]
    if kind == "record":
        for child in node.children:
            offset = _skip_value(child, data, offset)
        return offset
    return offset + FIXED_SIZES.get(kind, node.size)


def _number(data: memoryview, offset: int) -> tuple[int, int]:
    bits = 0
    for shift in (0, 7, 14, 21, 28, 35, 42, 49, 56, 63):
        byte, offset = data[offset], offset + 1
        bits |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (bits >> 1) ^ -(bits & 1), offset
    raise IndexError(offset)
