"""Shared utilities for corpus operators: tokenization, word hashing and row keys."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The row key includes a text hash so that rows with a null or duplicate id can still be distinguished.
ROW_KEY = ("doc_id", "text_hash")
# The odd integer nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
SHORT_WORD_BYTES = 24


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and a ``row`` struct that nests the input columns to avoid column name collisions."""
    return docs.select("doc_id", text_hash(), F.struct("*").alias("row"))


def iter_utf8_bytes(texts: pa.Array) -> Iterable[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_decoded_texts(texts: pa.Array) -> Iterable[str]:
    """Each text in turn; an empty one for a null. Spark lets crawled text hold invalid UTF-8, which is replaced."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def hash_words(tokens: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_spans(text: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word span in a text. Short words are hashed in vectorized 8-byte chunks without creating substrings."""
    uint64_view = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=1)
    lengths = ends - begins
    hashes, pending = mix_hashes(lengths.view(np.uint64)), slice(None)
    for offset in range(0, SHORT_WORD_BYTES, 8):
        chunks = uint64_view[begins[pending] + offset] & LOW_BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = mix_hashes(mix_hashes(hashes[pending] ^ chunks))
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = hash_words(
        [text[begin:end] for begin, end in zip(begins[pending], ends[pending])]
    )
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> np.uint64(29))


def hash_at_offsets(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the values at ``offsets`` into one hash per full sliding window. ``offsets`` must be ascending."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix_hashes(combined)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterable[pa.RecordBatch]:
    """Recursively halve batches until each fits in ``max_bytes`` or has one row, to bound the size of derived arrays."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            middle = batch.num_rows // 2
            yield from split_batches_by_size(
                [batch.slice(0, middle), batch.slice(middle)], max_bytes
            )
        elif batch.num_rows:
            yield batch
