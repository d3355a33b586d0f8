"""Vectorized decoding of an Arrow batch of Avro payloads inside a Spark task.

Messages that share a writer schema have the same fields in the same order, so they are decoded together, field by
field, with one cursor per message. Each step is a NumPy or Arrow operation over the whole batch.
"""

from collections.abc import Sequence
from decimal import MAX_EMAX, MAX_PREC, Context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtrail.functions.avro_blocks import MAP_KEY, get_entry_type, find_item_offsets
from rowtrail.functions.avro_text import (
    to_json_collection,
    to_json_object,
    to_json_string,
    format_scalars,
)
from rowtrail.functions.avro_types import AvroType

# Special target types, alongside regular Arrow types: render as plain text, render as JSON, or validate and skip.
TEXT = pa.string()
JSON = pa.json_()
SKIP = pa.null()

MIN_VECTORIZED_ROWS = 64
INVALID_COLLECTION_ERROR = (
    "an array or map is cut off or holds an impossible length, branch, index or text"
)
FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}

# Matches well-formed UTF-8 byte sequences as defined in RFC 3629.
VALID_UTF8_PATTERN = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def decode_payloads(
    payloads: pa.Array, schema: AvroType, target_type: pa.DataType
) -> tuple[pa.Array, pa.Array]:
    """Decode non-null payloads into ``target_type``. Returns the records and an error message per malformed payload.

    Every field is validated, even if the target type omits it. The record for a malformed payload is undefined.
    """
    payloads = payloads.cast(pa.binary())
    _, offsets_buffer, data = payloads.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(payloads) + 1, 4 * payloads.offset
    )
    # Pad the buffer so that a number can be read first and bounds-checked against its message afterwards.
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(16, np.uint8)])
    decoder = _VectorizedDecoder(padded, offsets[:-1], offsets[1:])
    records = decoder.read(schema, target_type, np.arange(len(payloads)))
    return records, pa.array(decoder.errors, pa.string())


class _VectorizedDecoder:
    """Decoder with one cursor per message or item. Methods take ``rows``, the ascending cursor indices to advance."""

    def __init__(self, data: np.ndarray, starts: Sequence[int], ends: Sequence[int]):
        self.data = data
        self.position = np.array(starts, np.int64)
        self.end = np.array(ends, np.int64)
        self.failed = np.zeros(len(starts), bool)
        self.errors = np.full(len(starts), None)

    def read(
        self, node: AvroType, target_type: pa.DataType, rows: np.ndarray
    ) -> pa.Array:
        if node.kind == "null" or not len(rows):
            return _null_array(len(rows), target_type)
        if node.kind == "union":
            return self._union(node, target_type, rows)
        if node.kind == "record":
            return self._record(node, target_type, rows)
        if node.kind in ("array", "map"):
            return self._collection(node, target_type, rows)
        return _cast_scalars(self._scalar(node, rows), node, target_type)

    def _union(
        self, node: AvroType, target_type: pa.DataType, rows: np.ndarray
    ) -> pa.Array:
        branches = self._index(rows, len(node.children), "impossible union branch")
        rows_by_branch = [
            np.flatnonzero(branches == branch) for branch in range(len(node.children))
        ]
        chunks = [
            self.read(child, target_type, rows[indices])
            for child, indices in zip(node.children, rows_by_branch)
        ]
        return restore_row_order(chunks, rows_by_branch)

    def _record(
        self, node: AvroType, target_type: pa.DataType, rows: np.ndarray
    ) -> pa.Array:
        if pa.types.is_struct(target_type):
            types = {field.name: field.type for field in target_type}
            decoded = {
                name: self.read(child, types.get(name, SKIP), rows)
                for name, child in node.fields
            }
            columns = [
                decoded[name] if name in decoded else _null_array(len(rows), dtype)
                for name, dtype in types.items()
            ]
            return pa.StructArray.from_arrays(columns, fields=list(target_type))
        item_type = _get_item_type(target_type, keyed=True)
        columns = [self.read(child, item_type, rows) for child in node.children]
        if item_type == SKIP:
            return _null_array(len(rows), target_type)
        if item_type == JSON:
            return to_json_object(node.names, columns, len(rows))
        names = pa.array(node.names, TEXT).take(
            np.tile(np.arange(len(columns)), len(rows))
        )
        values = (
            restore_row_order(columns, [np.arange(len(rows))] * len(columns))
            if columns
            else _null_array(0, item_type)
        )
        return pa.MapArray.from_arrays(
            np.arange(len(rows) + 1) * len(columns), names, values, target_type
        )

    def _collection(
        self, node: AvroType, target_type: pa.DataType, rows: np.ndarray
    ) -> pa.Array:
        """Decode the array or map items of all messages at once, using one cursor per item."""
        item_type = _get_item_type(target_type, keyed=node.kind == "map")
        valid_rows = rows[~self.failed[rows]]
        parent_rows, starts, ends = self._find_items(node, rows)
        item_decoder = _VectorizedDecoder(self.data, starts, ends)
        item_indices = np.arange(len(parent_rows))
        keys = (
            item_decoder.read(
                MAP_KEY, JSON if item_type == JSON else TEXT, item_indices
            )
            if node.kind == "map"
            else None
        )
        values = item_decoder.read(node.children[0], item_type, item_indices)
        self._fail(parent_rows[item_decoder.failed], INVALID_COLLECTION_ERROR)
        # The vectorized and row-by-row scans can fail on different checks first, so report the same error for all.
        self.errors[valid_rows[self.failed[valid_rows]]] = INVALID_COLLECTION_ERROR

        if item_type == SKIP:
            return _null_array(len(rows), target_type)
        if keys is not None:
            keep_indices = _deduplicate_map_keys(parent_rows, keys)
            parent_rows = parent_rows[keep_indices]
            keys = keys.take(keep_indices)
            values = values.take(keep_indices)
        offsets = pa.array(
            np.r_[np.searchsorted(parent_rows, rows), len(parent_rows)], pa.int32()
        )
        if item_type == JSON:
            return to_json_collection(keys, values, offsets)
        if keys is None:
            return pa.ListArray.from_arrays(offsets, values, target_type)
        return pa.MapArray.from_arrays(offsets, keys, values, target_type)

    def _find_items(self, node: AvroType, rows: np.ndarray) -> np.ndarray:
        """Scan each message's collection. Returns three arrays in item order: parent row, start offset and end offset.

        The scan is vectorized, one item per step, while at least ``MIN_VECTORIZED_ROWS`` messages have items left.
        The rest fall back to a row-by-row scan.
        """
        entry_type = get_entry_type(node)
        remaining = np.zeros(len(rows), np.int64)
        spans = [np.empty((3, 0), np.int64)]
        while len(rows) >= MIN_VECTORIZED_ROWS:
            at_block_end = remaining == 0
            counts = self._longs(rows[at_block_end])
            # A negative count is followed by the block's size in bytes.
            self._longs(rows[at_block_end][counts < 0])
            remaining[at_block_end] = self._checked_lengths(
                rows[at_block_end], np.abs(counts)
            )
            active = (remaining > 0) & ~self.failed[rows]
            rows, remaining, starts = (
                rows[active],
                remaining[active] - 1,
                self.position[rows[active]],
            )
            self.read(entry_type, SKIP, rows)
            spans.append([rows, starts, self.position[rows]])
        for row, count in zip(rows, remaining.tolist()):
            try:
                data = memoryview(self.data)[: self.end[row]]
                offsets, self.position[row] = find_item_offsets(
                    entry_type, data, int(self.position[row]), count
                )
                spans.append(
                    np.array(
                        [[row] * (len(offsets) // 2), offsets[::2], offsets[1::2]],
                        np.int64,
                    )
                )
            except IndexError:
                self._fail(np.array([row]), INVALID_COLLECTION_ERROR)
        items = np.concatenate(spans, axis=1)
        return items[:, np.argsort(items[0], kind="stable")]

    def _scalar(self, node: AvroType, rows: np.ndarray) -> pa.Array:
        if node.kind in ("int", "long"):
            return pa.array(self._longs(rows))
        if node.kind == "enum":
            return pa.array(node.names, TEXT).take(
                self._index(rows, len(node.names), "impossible enum index")
            )
        if node.kind in FIXED_WIDTH_DTYPES:
            dtype = FIXED_WIDTH_DTYPES[node.kind]
            start = self.position[rows]
            self._advance(rows, start + dtype.itemsize)
            values = (
                self.data[start[:, None] + np.arange(dtype.itemsize)]
                .view(dtype)
                .ravel()
            )
            return pa.array(values != 0 if node.kind == "boolean" else values)
        data = self._bytes(
            rows,
            (
                np.full(len(rows), node.size)
                if node.kind == "fixed"
                else self._longs(rows)
            ),
        )
        return self._checked_text(rows, data) if node.kind == "string" else data

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        """Read zigzag-encoded varints: seven data bits per byte, with the high bit as the continuation flag."""
        position = self.position[rows]
        bits = np.uint64(0)
        has_more = True
        for shift in range(0, 70, 7):
            byte = self.data.take(position) * has_more
            bits = bits | (byte & 0x7F).astype(np.uint64) << shift
            position += has_more
            has_more = byte >= 0x80
            if not has_more.any():
                break
        self._advance(rows, position)
        self._fail(rows[has_more], "a number is longer than ten bytes")
        return (bits >> 1).view(np.int64) ^ -(bits & 1).view(np.int64)

    def _index(self, rows: np.ndarray, num_choices: int, error: str) -> np.ndarray:
        index = self._longs(rows)
        invalid = (index < 0) | (index >= num_choices)
        self._fail(rows[invalid], error)
        return np.where(invalid, 0, index)

    def _bytes(self, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Read byte strings by viewing the buffer as alternating values and gaps, then copying out the values."""
        lengths = self._checked_lengths(rows, lengths)
        start = self.position[rows]
        self.position[rows] = start + lengths
        offsets = np.column_stack([start, start + lengths]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets.ravel()), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers).take(
            np.arange(0, offsets.size, 2)
        )

    def _checked_lengths(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        invalid = (lengths < 0) | (lengths > self.end[rows] - self.position[rows])
        self._fail(
            rows[invalid], "a length is negative or runs past the end of the body"
        )
        return np.where(invalid, 0, lengths)

    def _checked_text(self, rows: np.ndarray, data: pa.Array) -> pa.Array:
        try:
            return data.cast(TEXT)
        except pa.ArrowInvalid:
            valid = pc.match_substring_regex(data, VALID_UTF8_PATTERN)
            self._fail(rows[~valid.to_numpy(zero_copy_only=False)], "invalid UTF-8")
            return pc.if_else(valid, data, b"").cast(TEXT)

    def _advance(self, rows: np.ndarray, position: np.ndarray) -> None:
        self.position[rows] = position
        self._fail(rows[position > self.end[rows]], "the body ends early")

    def _fail(self, rows: np.ndarray, error: str) -> None:
        """Record each message's first error and move its cursor to the end so that later reads are safe."""
        if len(rows):
            self.errors[rows[~self.failed[rows]]] = error
            self.failed[rows] = True
            self.position[rows] = self.end[rows]


def restore_row_order(
    chunks: list[pa.Array], row_indices: list[np.ndarray]
) -> pa.Array:
    """Concatenate separately decoded chunks and restore the original row order."""
    non_empty_chunks = [chunk for chunk in chunks if len(chunk)] or chunks[:1]
    if len(non_empty_chunks) == 1:
        return non_empty_chunks[0]
    return pa.concat_arrays(non_empty_chunks).take(
        np.argsort(np.concatenate(row_indices), kind="stable")
    )


def _deduplicate_map_keys(parent_rows: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return the indices of the map entries to keep. A duplicate key keeps its last value and its first position."""
    codes = parent_rows * len(keys) + keys.dictionary_encode().indices.to_numpy()
    first_indices, indices_from_end = (
        np.unique(array, return_index=True)[1] for array in (codes, codes[::-1])
    )
    return len(keys) - 1 - indices_from_end[np.argsort(first_indices)]


def _null_array(length: int, target_type: pa.DataType) -> pa.Array:
    return pa.nulls(length, TEXT if target_type == JSON else target_type)


def _get_item_type(target_type: pa.DataType, keyed: bool) -> pa.DataType:
    """Return the target type for the elements of a record, map or array, given the container's target type."""
    if target_type in (TEXT, JSON):
        return JSON
    if keyed:
        return target_type.item_type if pa.types.is_map(target_type) else SKIP
    return target_type.value_type if pa.types.is_list(target_type) else SKIP


def _cast_scalars(
    values: pa.Array, node: AvroType, target_type: pa.DataType
) -> pa.Array:
    """Cast scalars to ``target_type``. Values that the type cannot represent become null."""
    if target_type == SKIP:
        return pa.nulls(len(values))
    if node.decimal and (
        target_type in (TEXT, JSON) or pa.types.is_decimal(target_type)
    ):
        return _decode_decimals(values, node.decimal[1], target_type)
    if target_type in (TEXT, JSON):
        is_quoted = target_type == JSON and node.kind in (
            "string",
            "enum",
            "bytes",
            "fixed",
        )
        return (
            to_json_string(format_scalars(values))
            if is_quoted
            else format_scalars(values)
        )
    if pa.types.is_integer(target_type) and node.kind in ("int", "long"):
        narrowed = values.cast(target_type, safe=False)
        return (
            values
            if target_type == values.type
            else pc.if_else(pc.equal(narrowed, values), narrowed, None)
        )
    if pa.types.is_floating(target_type) and node.kind in (
        "int",
        "long",
        "float",
        "double",
    ):
        return values.cast(target_type, safe=False)
    return values if values.type == target_type else pa.nulls(len(values), target_type)


def _decode_decimals(
    values: pa.Array, scale: int, target_type: pa.DataType
) -> pa.Array:
    context = Context(prec=MAX_PREC, Emax=MAX_EMAX)
    decimals = [
        context.scaleb(int.from_bytes(data, "big", signed=True), -scale)
        for data in values.to_pylist()
    ]
    if not pa.types.is_decimal(target_type):
        return pa.array([format(value, "f") for value in decimals], TEXT)
    limit = (
        10 ** (target_type.precision - target_type.scale)
        if scale <= target_type.scale
        else 0
    )
    return pa.array(
        [value if -limit < value < limit else None for value in decimals], target_type
    )
