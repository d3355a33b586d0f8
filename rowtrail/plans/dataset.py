"""Table schemas, shared constants and readers for the customer CDC dataset used by the built-in jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.envelopes import SOURCE_TYPE, RowShape
from rowtrail.sources.registry import REGISTRY_SCHEMA, SchemaRegistry
from rowtrail.sources.scratch import create_scratch_folder
from rowtrail.sources.topics import MESSAGE_SCHEMA, FolderTopic, stream_parquet

TOPIC_PREFIX = "cdc"
CAPTURED_TABLE = ("public", "customers")
CHANGE_TOPIC = "cdc.public.customers"
CHANGE_SUBJECT = "cdc.public.customers-value"
SNAPSHOT_TAKEN_AT = datetime(2025, 3, 1, tzinfo=UTC)

ATTRIBUTES = ("name", "email", "created_at", "updated_at")
CUSTOMER_SPEC = RowShape(
    keys=("id",), time_fields=("created_at", "updated_at"), fields=("id", *ATTRIBUTES)
)
CUSTOMER_CONTACT_SPEC = RowShape(keys=("id",), fields=("id", "name", "email"))
DELIVERY_ORDER = ("batch_id", "seq")
# Number of steps in which change log batches are replayed to jobs that handle late-arriving data.
ARRIVAL_STEPS = 4
LOG_ORDER_LAYOUT = ChangeLayout(
    keys=("id",),
    order=("seq",),
    attributes=(*ATTRIBUTES, "cdc_timestamp", "kafka_timestamp"),
)

POSITION_SCHEMA = "kafka_partition int, kafka_offset bigint"
CONTACT_SCHEMA = "id bigint, name string, email string"
CUSTOMER_SCHEMA = f"{CONTACT_SCHEMA}, created_at timestamp, updated_at timestamp"
IMAGE_SCHEMA = f"{CONTACT_SCHEMA}, created_at bigint, updated_at bigint"
VALIDITY_SCHEMA = "valid_from timestamp, valid_to timestamp, is_current boolean"
AUDIT_SCHEMA = (
    "cdc_timestamp timestamp, kafka_timestamp timestamp, processed_at timestamp"
)
VERSION_SCHEMA = f"seq bigint, {CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}"

TABLE_SCHEMAS = {
    "customer_topic": MESSAGE_SCHEMA,
    "app_topics": MESSAGE_SCHEMA,
    "schema_registry": REGISTRY_SCHEMA,
    "checkpoint_offsets": (
        "batch_id bigint, topic string, kafka_partition int, start_offset bigint, end_offset bigint, "
        "batch_time timestamp, is_committed boolean"
    ),
    "change_envelopes": (
        f"seq bigint, tx_id bigint, before struct<{IMAGE_SCHEMA}>, after struct<{IMAGE_SCHEMA}>, "
        f"op string, ts_ms bigint, source {SOURCE_TYPE.simpleString()}"
    ),
    "customer_changes": (
        f"seq bigint, {CUSTOMER_SCHEMA}, operation string, cdc_timestamp timestamp, kafka_timestamp timestamp, "
        "batch_id bigint"
    ),
    "customer_history": f"{VERSION_SCHEMA}, {AUDIT_SCHEMA}, opened_commit bigint, closed_commit bigint",
    "source_customers": CUSTOMER_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A directory containing a Parquet file or directory named ``<name>.parquet`` for each table in TABLE_SCHEMAS."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.location(table)
        )

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(self.spark, self.location(table), TABLE_SCHEMAS[table])

    @cached_property
    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.read(self.spark, self.location("schema_registry"))

    @property
    def change_topic(self) -> FolderTopic:
        return FolderTopic(self.location("customer_topic"))

    def app_topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.location("app_topics"), name)

    def output(self, name: str) -> str:
        """Return an output path in this run's scratch directory."""
        return f"{self._scratch}/{name}"

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self.spark, "run")
