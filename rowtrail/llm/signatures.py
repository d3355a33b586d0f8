"""Match windows that share a signature, with skew handling for hot signatures.

Most signatures are unique, so windows are shuffled once, in blocks, and only those with a match are unpacked into
rows. If a signature is hot within a batch, only its first window, the representative, is sent to the signature's task,
with the batch's window count for that signature as its ``weight``. The remaining windows get weight zero, are salted
across all tasks and are then joined to the representative's result.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.llm.blocks import (
    BLOCK_SCHEMA,
    Batches,
    partition_into_blocks,
    to_record_array,
    get_bucket_count,
    coalesce_batches,
    argsort_hashes,
    to_record_dtype,
    is_group_start,
    reduce_blocks,
)
from rowtrail.operators.lookups import Lookup
from rowtrail.session import register_pickle_by_value
from rowtrail.sources.scratch import materialize_and_count

register_pickle_by_value(__name__)

WindowExtractor = Callable[[Batches], Batches]

# A signature is hot within a batch if its window count exceeds both this threshold and the average bucket size.
HOT_SIGNATURE_THRESHOLD = 8
INT64_MAX = np.iinfo(np.int64).max
OWN = ("doc_id", "begin", "end")
SOURCE = ("source_id", "source_begin", "source_end")
WINDOW_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "doc_id": pa.int64(),
        "begin": pa.int32(),
        "end": pa.int32(),
    }
)
ROLE_SCHEMA = pa.schema({"weight": pa.int32(), "wanted": pa.bool_()})
MATCH_SCHEMA = pa.schema(
    [*zip(SOURCE, WINDOW_SCHEMA.types[1:]), ("n_holders", pa.int64())]
)


def match_first_occurrence(
    df: DataFrame, extract_windows: WindowExtractor, **passthrough_cols: pa.DataType
) -> DataFrame:
    """Return every window except the first occurrence of each signature.

    The ``SOURCE`` columns identify the first occurrence, and ``n_holders`` counts the windows with that signature.
    A window with a null in any of ``passthrough_cols`` is not returned, but can still be the source of others.
    """
    return _match_windows(df, extract_windows, passthrough_cols).filter(
        "doc_id > source_id OR begin > source_begin"
    )


def find_windows_by_signature(
    signatures: DataFrame,
    df: DataFrame,
    extract_windows: WindowExtractor,
    **passthrough_cols: pa.DataType
) -> DataFrame:
    """Return all windows whose signature is in ``signatures``, including first occurrences.

    The output columns are the same as for ``match_first_occurrence``. ``passthrough_cols`` must not contain nulls.
    """
    requests = signatures.select(
        "signature", F.lit(INT64_MAX).alias("doc_id"), F.expr("int(NULL) AS begin")
    )
    return _match_windows(df, extract_windows, passthrough_cols, requests)


def _match_windows(
    df: DataFrame,
    extract_windows: WindowExtractor,
    passthrough_cols: dict,
    requests: DataFrame | None = None,
) -> DataFrame:
    fields = [*WINDOW_SCHEMA, *pa.schema(passthrough_cols), *ROLE_SCHEMA]
    layout = to_record_dtype(fields)
    build_blocks = partial(_build_bucket_blocks, layout, get_bucket_count(df))
    blocks = df.mapInArrow(
        lambda batches: build_blocks(extract_windows(batches)), BLOCK_SCHEMA
    )
    if requests is not None:
        blocks = blocks.union(requests.mapInArrow(build_blocks, BLOCK_SCHEMA))
    matched_df = reduce_blocks(
        blocks,
        layout,
        partial(_match_batch, requests is not None),
        pa.schema([*fields, *MATCH_SCHEMA]),
    )
    if requests is None:
        matched_df = matched_df.withColumn(
            "signature", F.expr("IF(weight != 1, signature, NULL)")
        )
    matched_df, n_salted = materialize_and_count(matched_df, "weight = 0")
    if n_salted:
        representatives = Lookup.store(
            matched_df.filter("weight > 1")
            .select("signature", *MATCH_SCHEMA.names)
            .distinct()
        )
        salted_df = representatives.join(
            matched_df.filter("weight = 0").drop(*MATCH_SCHEMA.names),
            ["signature"],
            "inner",
            OWN,
        )
        matched_df = matched_df.filter("weight > 0").unionByName(salted_df)
    return matched_df.filter("wanted").drop(*ROLE_SCHEMA.names)


def _build_bucket_blocks(
    layout: np.dtype, n_buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        windows = to_record_array(batch, layout)
        keys = batch["signature"].to_numpy().copy()
        weights = _compute_weights(
            windows, max(HOT_SIGNATURE_THRESHOLD, batch.num_rows // n_buckets)
        )
        validity_masks = [
            column.is_valid().to_numpy(zero_copy_only=False)
            for column in batch.columns
            if column.null_count
        ]
        windows["weight"], windows["wanted"] = weights, np.logical_and.reduce(
            validity_masks
        )
        salted_indices = np.flatnonzero(weights == 0)
        keys[salted_indices] += (
            windows["doc_id"][salted_indices] ^ windows["begin"][salted_indices]
        )
        if validity_masks:
            keep_indices = np.flatnonzero(windows["wanted"] | (weights > 0))
            windows = windows.take(keep_indices)
            keys = keys[keep_indices]
        yield partition_into_blocks(windows, keys, n_buckets)


def _compute_weights(windows: np.ndarray, hot_threshold: int) -> np.ndarray:
    signatures, doc_ids, begins, ends = (windows[name] for name in WINDOW_SCHEMA.names)
    sorted_keys = np.sort(signatures)
    weights = np.ones(len(signatures), np.int32)
    hot_keys = sorted_keys[hot_threshold:][
        sorted_keys[hot_threshold:] == sorted_keys[:-hot_threshold]
    ]
    if len(hot_keys):
        is_hot = pc.is_in(
            pa.array(signatures), pa.array(hot_keys[is_group_start(hot_keys)])
        )
        hot_rows = np.flatnonzero(is_hot.to_numpy(zero_copy_only=False))
        hot_rows = hot_rows[
            np.lexsort(
                (
                    ends[hot_rows],
                    begins[hot_rows],
                    doc_ids[hot_rows],
                    signatures[hot_rows],
                )
            )
        ]
        group_starts = np.flatnonzero(is_group_start(signatures[hot_rows]))
        weights[hot_rows] = 0
        weights[hot_rows[group_starts]] = np.diff(group_starts, append=len(hot_rows))
    return weights


def _match_batch(on_request: bool, windows: np.ndarray) -> pa.RecordBatch:
    """Return the windows needed downstream, with the ``MATCH_SCHEMA`` columns added.

    A signature lookup request is encoded as a window with ``wanted`` set to false.
    """
    signatures = windows["signature"].astype(np.uint64)
    order = argsort_hashes(signatures)
    is_start = is_group_start(signatures[order])
    is_singleton = (
        is_start & np.append(is_start[1:], True) & (windows["weight"] == 1)[order]
    )
    windows, is_start = windows.take(order[~is_singleton]), is_start[~is_singleton]
    group_starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    doc_ids, begins, ends, weights = (
        windows[name].astype(np.int64) for name in (*OWN, "weight")
    )
    source_ids = np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    wanted = windows["wanted"]
    spans = np.minimum.reduceat(
        np.where(doc_ids == source_ids, begins << 32 | ends, INT64_MAX), group_starts
    )[group_ids]
    if on_request:
        keep_mask = wanted & np.logical_or.reduceat(~wanted, group_starts)[
            group_ids
        ] | (weights == 0)
        weights *= wanted
    else:
        keep_mask = wanted & ((doc_ids > source_ids) | (begins > spans >> 32)) | (
            weights != 1
        )
    n_occurrences = np.add.reduceat(weights, group_starts)[group_ids[keep_mask]]
    spans = spans[keep_mask]
    match_cols = (
        source_ids[keep_mask],
        (spans >> 32).astype(np.int32),
        spans.astype(np.int32),
        n_occurrences,
    )
    return pa.record_batch(
        {name: windows[name][keep_mask] for name in windows.dtype.names}
        | dict(zip(MATCH_SCHEMA.names, match_cols))
    )
