"""Format decoded Arrow columns as text or JSON, for output whose schema is not known in advance."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPECIAL_FLOATS = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
# Characters to escape in JSON strings. The backslash must come first because the other escapes add backslashes.
ESCAPED_CHARACTERS = ["\\", '"', *map(chr, range(32))]


def format_scalars(values: pa.Array) -> pa.Array:
    """Format numbers in shortest plain decimal notation, booleans as true or false, and bytes as lowercase hex."""
    if pa.types.is_binary(values.type):
        _, offsets, data = values.buffers()
        hex_offsets = (
            np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset) * 2
        )
        return pa.StringArray.from_buffers(
            len(values), pa.py_buffer(hex_offsets), pa.py_buffer(data.hex().lower())
        )
    text = values.cast(pa.string())
    if pa.types.is_floating(values.type):
        needs_reformat = pc.match_substring_regex(text, "[a-z]")
        formatted = [
            np.format_float_positional(value, trim="0")
            for value in values.filter(needs_reformat).to_numpy()
        ]
        text = pc.if_else(
            pc.match_substring(text, "."), text, _concat_elementwise(text, ".0")
        )
        text = pc.replace_with_mask(
            text,
            needs_reformat,
            pa.array([SPECIAL_FLOATS.get(s, s) for s in formatted], pa.string()),
        )
    return text


def to_json_string(text: pa.Array) -> pa.Array:
    """Encode text as JSON strings, using short escape sequences and leaving non-ASCII characters unescaped."""
    data = text.buffers()[2].to_pybytes()
    for character in ESCAPED_CHARACTERS:
        if character.encode() in data:
            text = pc.replace_substring(text, character, json.dumps(character)[1:-1])
    return _concat_elementwise('"', text, '"')


def to_json_object(
    names: tuple[str, ...], columns: list[pa.Array], num_rows: int
) -> pa.Array:
    """Build one JSON object per row from field names and their columns of JSON-encoded values."""
    parts = [pa.repeat("{", num_rows)]
    for index, (name, column) in enumerate(zip(names, columns)):
        parts += [
            ("," if index else "") + json.dumps(name, ensure_ascii=False) + ":",
            column,
        ]
    return _concat_elementwise(*parts, "}")


def to_json_collection(
    keys: pa.Array | None, values: pa.Array, offsets: pa.Array
) -> pa.Array:
    """Join each row's JSON values into an array, or into an object if already-quoted ``keys`` are given."""
    items, brackets = (
        (values.fill_null("null"), "[]")
        if keys is None
        else (_concat_elementwise(keys, ":", values), "{}")
    )
    return _concat_elementwise(
        brackets[0],
        pc.binary_join(pa.ListArray.from_arrays(offsets, items), ","),
        brackets[1],
    )


def _concat_elementwise(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(
        *parts, "", null_handling="replace", null_replacement="null"
    )
