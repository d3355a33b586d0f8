"""Message topics, read from Kafka or from a Parquet folder with the same schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.sources.files import StoragePath

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_timestamp timestamp, timestamp_type int"
)
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")
MAX_PARTITIONS = 100_000

# Maps Spark's Kafka source columns to their names in MESSAGE_SCHEMA.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
    "timestampType": "timestamp_type",
}
KAFKA_EARLIEST = -2


class Topic(Protocol):
    """A log of messages with the columns of MESSAGE_SCHEMA. Missing offsets are never an error."""

    def read(self, spark: SparkSession, ranges: DataFrame | None = None) -> DataFrame:
        """Read all messages, or only those in ``[start_offset, end_offset)`` for each listed ``kafka_partition``."""

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, or from the ``start_offset`` of each listed ``kafka_partition``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector; ``options`` are passed through to it.

    The connector requires offsets for either all partitions or none, so set ``partitions`` to the partition count if
    the start offsets may omit some.
    """

    servers: str
    name: str
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, ranges: DataFrame | None = None) -> DataFrame:
        return (
            spark.read.format("kafka")
            .options(**self.read_options(ranges))
            .load()
            .withColumnsRenamed(KAFKA_COLUMNS)
        )

    def stream(
        self,
        spark: SparkSession,
        start_offsets: DataFrame | None = None,
        max_per_batch: int | None = None,
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.stream_options(start_offsets, max_per_batch)
        )
        return reader.load().withColumnsRenamed(KAFKA_COLUMNS)

    def read_options(self, ranges: DataFrame | None = None) -> dict[str, str]:
        if ranges is None:
            return self._options(
                subscribe=self.name, startingOffsets="earliest", endingOffsets="latest"
            )
        start_offsets = _offsets_by_partition(ranges, "start_offset")
        end_offsets = _offsets_by_partition(ranges, "end_offset")
        return self._options(
            assign=json.dumps({self.name: sorted(start_offsets)}),
            startingOffsets=json.dumps({self.name: start_offsets}),
            endingOffsets=json.dumps({self.name: end_offsets}),
        )

    def stream_options(
        self, start_offsets: DataFrame | None = None, max_per_batch: int | None = None
    ) -> dict[str, str]:
        source_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        if start_offsets is not None:
            offsets = dict.fromkeys(
                range(self.partitions), KAFKA_EARLIEST
            ) | _offsets_by_partition(start_offsets, "start_offset")
            source_options["startingOffsets"] = (
                json.dumps({self.name: offsets}) if offsets else "earliest"
            )
        if max_per_batch:
            source_options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return self._options(**source_options)

    def _options(self, **source_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "failOnDataLoss": "false",
            **source_options,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """Messages stored as Parquet, such as a topic archive. ``name`` selects one topic if the folder contains several.

    Streaming reads whole files as they arrive. For rate-limited batches, see ``sources.capped``.
    """

    location: str
    name: str | None = None

    def read(self, spark: SparkSession, ranges: DataFrame | None = None) -> DataFrame:
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        messages = self._own(reader.parquet(self.location))
        return messages if ranges is None else filter_by_offset_ranges(messages, ranges)

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        messages = self._own(stream_parquet(spark, self.location, MESSAGE_SCHEMA))
        return (
            messages
            if start_offsets is None
            else filter_from_offsets(messages, start_offsets)
        )

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(F.col("topic") == self.name)
        )


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all files under a folder, with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if StoragePath(spark, location).is_file():
        # The file source requires a folder or a glob, so express the file name as a glob pattern.
        parent, _, name = location.rpartition("/")
        location = f"{parent or '.'}/{{{name}}}"
    return reader.parquet(location)


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after the ``start_offset`` of their ``kafka_partition``. Unlisted partitions are kept in full."""
    offsets = collect_offsets(
        start_offsets.select("kafka_partition", "start_offset").dropna()
    )
    # The minimum start offset can be pushed down to the Parquet scan, unlike the per-partition offsets.
    has_start_offset = F.col("kafka_partition").isin(
        offsets["kafka_partition"].to_pylist()
    )
    return (
        messages.filter(
            ~has_start_offset
            | (
                F.col("kafka_offset")
                >= min(offsets["start_offset"].to_pylist(), default=0)
            )
        )
        .join(
            F.broadcast(messages.sparkSession.createDataFrame(offsets)),
            "kafka_partition",
            "left",
        )
        .filter("start_offset IS NULL OR kafka_offset >= start_offset")
        .select(*messages.columns)
    )


def filter_by_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep messages in ``[start_offset, end_offset)`` for each ``kafka_partition`` in ``ranges``."""
    bounds = collect_offsets(
        ranges.select("kafka_partition", "start_offset", "end_offset")
    )
    # The global bounds can be pushed down to the Parquet scan, unlike the per-partition bounds.
    min_start = min(bounds["start_offset"].to_pylist(), default=0)
    max_end = max(bounds["end_offset"].to_pylist(), default=0)
    return (
        messages.filter(f"kafka_offset >= {min_start} AND kafka_offset < {max_end}")
        .join(
            F.broadcast(messages.sparkSession.createDataFrame(bounds)),
            "kafka_partition",
        )
        .filter("kafka_offset >= start_offset AND kafka_offset < end_offset")
        .select(*messages.columns)
    )


def broadcast_offsets(offsets: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame with one row per topic partition, check its size, and add a broadcast hint."""
    return F.broadcast(offsets.sparkSession.createDataFrame(collect_offsets(offsets)))


def collect_offsets(offsets: DataFrame) -> pa.Table:
    """Collect a DataFrame with one row per topic partition to the driver, enforcing the MAX_PARTITIONS limit."""
    table = offsets.limit(MAX_PARTITIONS + 1).toArrow()
    if table.num_rows > MAX_PARTITIONS:
        raise ValueError(
            f"expected one row per partition, but got more than {MAX_PARTITIONS}"
        )
    return table


def _offsets_by_partition(offsets: DataFrame, column: str) -> dict[int, int]:
    return {
        row["kafka_partition"]: row[column]
        for row in collect_offsets(offsets).to_pylist()
    }
