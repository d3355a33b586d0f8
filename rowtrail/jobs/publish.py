"""CDC producer: publishes change envelopes to a topic as framed Avro messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.functions.times import from_epoch_millis
from rowtrail.operators.encoding import encode, with_schema_violation
from rowtrail.operators.envelopes import changed_key
from rowtrail.operators.keyed import first_per_key
from rowtrail.operators.ordered import Ordering, before
from rowtrail.sources.files import StoragePath
from rowtrail.sources.registry import RegisteredSchema, SchemaRegistry
from rowtrail.sources.scratch import materialize_and_count
from rowtrail.sources.topics import FolderTopic, broadcast_offsets

log = logging.getLogger(__name__)

_IS_REJECTED = "_rejected IS NOT NULL"


def publish(
    envelopes_df: DataFrame,
    registry: SchemaRegistry,
    topic: FolderTopic,
    key_cols: Sequence[str],
    order_col: str,
    *,
    partitions: int,
    version: int | None = None,
) -> DataFrame:
    """Append envelopes to a named topic and return each rejected one's ``order_col`` and invalid field (``misfit``).

    Keys and values are encoded with the subjects ``<topic>-key`` and ``<topic>-value`` at ``version``, which defaults
    to the latest. Envelopes are deduplicated on ``order_col``, which is also written to the log. Messages with the
    same key go to the same partition, in order. A delete is followed by a tombstone, and offsets continue from the
    log end offset.
    """
    key_schema, value_schema = (
        registry.by_subject(f"{topic.name}-{suffix}", version)
        for suffix in ("key", "value")
    )
    deduplicated_df = first_per_key(envelopes_df, [order_col], [order_col])
    encoded_df, rejected_count = materialize_and_count(
        _encode_envelopes(
            deduplicated_df, key_cols, order_col, key_schema, value_schema
        ),
        _IS_REJECTED,
    )
    messages_df = _with_tombstones(encoded_df.filter(f"NOT {_IS_REJECTED}"))
    _assign_partitions_and_offsets(
        messages_df, topic, order_col, partitions
    ).write.mode("append").parquet(topic.location)

    if rejected_count:
        log.warning(
            "%d changes do not fit the schemas of %s and were not published",
            rejected_count,
            topic.name,
        )
    rejected_df = with_schema_violation(
        encoded_df.filter(_IS_REJECTED), F.col("_rejected"), value_schema
    )
    return rejected_df.select(
        order_col, F.coalesce("misfit", F.lit("key")).alias("misfit")
    )


def _encode_envelopes(
    envelopes_df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    key_schema: RegisteredSchema,
    value_schema: RegisteredSchema,
) -> DataFrame:
    """Encode each envelope's key and value. If either violates its schema, ``_rejected`` contains the envelope."""
    df = envelopes_df.select(
        order_col,
        "op",
        "ts_ms",
        F.struct(*map(changed_key, key_cols)).alias("_key"),
        F.struct("*").alias("_envelope"),
    )
    has_key = F.expr(" AND ".join(f"_key.`{key}` IS NOT NULL" for key in key_cols))
    df = encode(df, F.when(has_key, F.col("_key")), key_schema, into="msg_key")
    df = encode(df, F.col("_envelope"), value_schema, into="msg_value")
    rejected_envelope = F.when(
        F.isnull("msg_value") | (has_key & F.isnull("msg_key")), F.col("_envelope")
    )
    return df.select(
        order_col,
        "op",
        "ts_ms",
        "msg_key",
        "msg_value",
        rejected_envelope.alias("_rejected"),
    )


def _with_tombstones(encoded_df: DataFrame) -> DataFrame:
    values = F.expr(
        "IF(op = 'd' AND msg_key IS NOT NULL, array(msg_value, NULL), array(msg_value))"
    )
    return encoded_df.withColumn("msg_value", F.explode(values)).withColumn(
        "_is_tombstone", F.isnull("msg_value")
    )


def _assign_partitions_and_offsets(
    messages_df: DataFrame, topic: FolderTopic, order_col: str, partitions: int
) -> DataFrame:
    """Assign each message a partition, an offset and a non-decreasing broker timestamp (running max capture time)."""
    partition_hash = F.when(F.isnull("msg_key"), F.hash(order_col)).otherwise(
        F.hash("msg_key")
    )
    partitioned_df = messages_df.withColumns(
        {
            "kafka_partition": F.pmod(partition_hash, F.lit(partitions)),
            "_captured_at": from_epoch_millis(F.col("ts_ms")),
        }
    )
    indexed_df = Ordering.plan(
        partitioned_df, ["kafka_partition"], [order_col, "_is_tombstone"]
    ).scan(
        partitioned_df,
        _index=before(F.lit(1), "sum"),
        _latest=before("_captured_at", "max"),
    )
    return indexed_df.join(
        _get_end_offsets(messages_df.sparkSession, topic), "kafka_partition", "left"
    ).select(
        "msg_key",
        "msg_value",
        F.lit(topic.name).alias("topic"),
        "kafka_partition",
        F.expr("coalesce(_end_offset, 0) + coalesce(_index, 0)").alias("kafka_offset"),
        F.expr("greatest(_captured_at, _latest, _end_time, timestamp_micros(0))").alias(
            "kafka_timestamp"
        ),
        F.lit(0).alias("timestamp_type"),
        order_col,
    )


def _get_end_offsets(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    StoragePath(spark, topic.location).make_folder()
    end_offset = (F.max("kafka_offset") + 1).alias("_end_offset")
    end_time = F.max("kafka_timestamp").alias("_end_time")
    return broadcast_offsets(
        topic.read(spark).groupBy("kafka_partition").agg(end_offset, end_time)
    )
