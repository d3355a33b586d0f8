"""Rate-limited micro-batches from a file-backed topic, split by offset range like Spark's Kafka source."""

import json
from collections.abc import Callable
from itertools import accumulate, count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.sources.files import StoragePath
from rowtrail.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    filter_from_offsets,
    collect_offsets,
)

# Maps each partition ID, as a string, to its start offset (inclusive) and end offset (exclusive).
OffsetRanges = dict[str, list[int]]

RANGE_SCHEMA = pa.schema(
    {
        "kafka_partition": pa.int32(),
        "start_offset": pa.int64(),
        "end_offset": pa.int64(),
    }
)
INITIAL_CAP_FRACTION = 0.98


class CappedTopic:
    """A micro-batch source that limits each batch to ``cap`` messages, regardless of file boundaries.

    Spark's file source only batches whole files, so the stream acts only as a trigger and each batch reads its offset
    ranges from the folder's current contents. The ranges are checkpointed first, so a retry reads the same ranges.
    """

    def __init__(self, spark: SparkSession, topic: FolderTopic, cap: int):
        if cap < 1:
            raise ValueError("the cap must be at least one message")
        self.sparkSession = spark
        self.schema = StructType.fromDDL(MESSAGE_SCHEMA)
        self.topic, self.cap = topic, cap

    def clock(self) -> DataFrame:
        return (
            self.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def reader(self, checkpoint: StoragePath) -> Callable[[int], DataFrame | None]:
        """Return a function for one job run that maps a batch ID to its messages, or to None if there are no new ones."""
        ranges_dir = checkpoint / "ranges"
        file_names = [name for name in ranges_dir.names() if name.isdigit()]
        latest_ranges: OffsetRanges = (
            json.loads((ranges_dir / file_names[-1]).read_text()) if file_names else {}
        )

        def read_batch(batch_id: int) -> DataFrame | None:
            ranges_file = ranges_dir / f"{batch_id:012d}"
            if not ranges_file.exists():
                resume_offsets = {
                    partition: [end, end]
                    for partition, (_, end) in latest_ranges.items()
                }
                if not (ranges := self._next_ranges(resume_offsets)):
                    return None
                ranges_file.publish_text(json.dumps(resume_offsets | ranges))
            latest_ranges.update(json.loads(ranges_file.read_text()))
            return self._read(latest_ranges)

        return read_batch

    def _next_ranges(self, resume_offsets: OffsetRanges) -> OffsetRanges:
        """Allocate the cap across partitions in proportion to their backlog, widening ranges to allow for offset gaps."""
        unread = filter_from_offsets(
            self.topic.read(self.sparkSession), self._frame(resume_offsets)
        ).groupBy("kafka_partition")
        backlog = collect_offsets(
            unread.agg(F.count("*"), F.min("kafka_offset"), F.max("kafka_offset") + 1)
        )
        partitions, sizes, starts, ends = (
            column.to_pylist() for column in backlog.sort_by("kafka_partition")
        )
        total = sum(sizes)
        if total <= self.cap:
            return {
                str(partition): [start, end]
                for partition, start, end in zip(partitions, starts, ends)
            }
        bounds = (
            self.cap * running_total // total
            for running_total in accumulate(sizes, initial=0)
        )
        quotas = [high - low for low, high in pairwise(bounds)]
        scale = INITIAL_CAP_FRACTION
        for attempt in count():
            # A range no wider than its quota cannot exceed that quota, so this loop always terminates.
            ranges = {
                str(partition): [
                    start,
                    start + max(quota, int(scale * quota * (end - start) / size)),
                ]
                for partition, size, start, end, quota in zip(
                    partitions, sizes, starts, ends, quotas
                )
            }
            message_count = self._read(ranges).count()
            if message_count <= self.cap:
                return ranges
            scale *= self.cap / message_count / 2**attempt

    def _read(self, ranges: OffsetRanges) -> DataFrame:
        non_empty_ranges = {
            partition: bounds
            for partition, bounds in ranges.items()
            if bounds[0] < bounds[1]
        }
        return self.topic.read(self.sparkSession, self._frame(non_empty_ranges))

    def _frame(self, ranges: OffsetRanges) -> DataFrame:
        rows = [
            dict(zip(RANGE_SCHEMA.names, (int(partition), *bounds)))
            for partition, bounds in ranges.items()
        ]
        return self.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, RANGE_SCHEMA)
        )


def read_rate_limited_topic(
    spark: SparkSession, topic: FolderTopic | KafkaTopic, cap: int
) -> DataFrame | CappedTopic:
    """Return a micro-batch source that reads a topic from its earliest offset, at most ``cap`` messages per batch."""
    return (
        topic.stream(spark, max_per_batch=cap)
        if isinstance(topic, KafkaTopic)
        else CappedTopic(spark, topic, cap)
    )
