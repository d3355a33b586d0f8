"""Groups large volumes of narrow numeric rows by shuffling them as one binary block per batch and hash bucket."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from rowtrail.llm.text import split_batches_by_size, mix_hashes
from rowtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]
Reducer = Callable[[np.ndarray], pa.RecordBatch]

BLOCK_SCHEMA = "bucket int, records binary"
RECORDS_PER_BATCH = 500_000
REDUCE_BATCH_BYTES = 1 << 21
# Each task keeps only a few of its buckets in memory at a time.
MIN_BUCKETS, BUCKETS_PER_PARTITION = 4096, 16


def reduce_groups(
    df: DataFrame, keys: Sequence[str], reducer: Reducer, output_schema: pa.Schema
) -> DataFrame:
    """Apply ``reducer`` to unsorted record arrays that each contain many complete groups. Values must not be null."""
    layout = to_record_dtype(to_arrow_schema(df.schema))
    blocks_df = df.mapInArrow(
        partial(_hash_partition_batches, keys, layout, get_bucket_count(df)),
        BLOCK_SCHEMA,
    )
    return reduce_blocks(blocks_df, layout, reducer, output_schema)


def reduce_blocks(
    blocks_df: DataFrame, layout: np.dtype, reducer: Reducer, output_schema: pa.Schema
) -> DataFrame:
    blocks_df = blocks_df.repartition("bucket").sortWithinPartitions("bucket")
    return blocks_df.mapInArrow(
        lambda batches: map(reducer, _iter_complete_buckets(layout, batches)),
        from_arrow_schema(output_schema),
    )


def get_bucket_count(df: DataFrame) -> int:
    return max(
        MIN_BUCKETS,
        BUCKETS_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def to_record_dtype(fields: Iterable[pa.Field]) -> np.dtype:
    return np.dtype([(field.name, field.type.to_pandas_dtype()) for field in fields])


def coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about RECORDS_PER_BATCH rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + batch.num_rows) >= RECORDS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def to_record_array(batch: pa.RecordBatch, layout: np.dtype) -> np.ndarray:
    """Convert a batch to a record array, filling nulls and missing fields with zero."""
    records = np.zeros(batch.num_rows, layout)
    for name, column in zip(batch.schema.names, batch.columns):
        records[name] = (
            column.fill_null(0) if column.null_count else column
        ).to_numpy()
    return records


def partition_into_blocks(
    records: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (mix_hashes(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    bucket_sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
    offsets = np.append(0, np.cumsum(bucket_sizes[nonempty_buckets])) * records.itemsize
    record_bytes = records.take(np.argsort(buckets, kind="stable")).view(np.uint8)
    blocks = pa.Array.from_buffers(
        pa.large_binary(),
        len(nonempty_buckets),
        [None, *map(pa.py_buffer, (offsets, record_bytes))],
    )
    return pa.record_batch(
        {"bucket": nonempty_buckets, "records": blocks.cast(pa.binary())}
    )


def is_group_start(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(sorted_columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in sorted_columns]
    )
    return is_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Like ``np.argsort``, but faster: sort with indices packed into the low bits, then fix any remaining disorder."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def _hash_partition_batches(
    keys: Sequence[str], layout: np.dtype, n_buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        hashes = np.zeros(batch.num_rows, np.uint64)
        for key in keys:
            hashes = mix_hashes(hashes) + batch[key].to_numpy().astype(np.uint64)
        yield partition_into_blocks(to_record_array(batch, layout), hashes, n_buckets)


def _iter_complete_buckets(layout: np.dtype, batches: Batches) -> Iterator[np.ndarray]:
    """Yield record arrays containing a few complete buckets each. The input blocks must be sorted by bucket."""
    buffer, last_bucket = [], None
    for batch in split_batches_by_size(batches, REDUCE_BATCH_BYTES):
        buckets = batch["bucket"].to_numpy()
        blocks = batch["records"].to_numpy(zero_copy_only=False).tolist()
        if buckets[-1] != last_bucket:
            split_index = buckets.searchsorted(last_bucket := buckets[-1])
            if buffer or split_index:
                yield np.frombuffer(b"".join(buffer + blocks[:split_index]), layout)
            buffer, blocks = [], blocks[split_index:]
        buffer += blocks
    if buffer:
        yield np.frombuffer(b"".join(buffer), layout)
