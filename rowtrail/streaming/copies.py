"""Deduplication for streams in which a single row may have a very large number of duplicates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each combination of ``key_columns``, no matter how late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every row, which would send all duplicates of a key to a single task. To
    limit this skew, rows are first deduplicated within each Arrow batch.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)
