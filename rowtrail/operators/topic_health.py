"""Health reports for raw topics: schema usage, field drift and decode success rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.functions.framing import frame_schema_id
from rowtrail.operators.decoding import decode, validate
from rowtrail.operators.envelopes import changed_key, envelope_type
from rowtrail.operators.offsets import count_per_batch, enclosing_ranges
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import POSITION_COLUMNS, filter_by_offset_ranges


def summarize_schema_usage(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Report how often and when each topic used each schema id, registered or not, without decoding payloads."""
    usage = (
        messages.select(
            "topic",
            frame_schema_id(F.col("msg_value")).alias("schema_id"),
            "kafka_timestamp",
        )
        .groupBy("topic", "schema_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .filter("schema_id IS NOT NULL")
    )
    enriched = usage.join(registry.listing(), "schema_id", "left").withColumn(
        "is_known", F.isnotnull("subject")
    )
    return enriched.select(
        "topic",
        "schema_id",
        "is_known",
        "subject",
        "version",
        "messages",
        "first_seen",
        "last_seen",
    )


def profile_field_drift(messages: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Count the decoded messages per topic in which each top-level field is present, absent or null.

    Also reports when each field was first and last seen.
    """
    fields = decode(messages, registry, errors="skip").select(
        "topic",
        "schema_id",
        "kafka_timestamp",
        F.posexplode_outer("record").alias("place", "field_name", "value"),
    )
    per_schema = fields.groupBy("topic", "schema_id", "field_name").agg(
        F.count("*").alias("present"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.expr("count_if(coalesce(place, 0) = 0)").alias("first_fields"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    # Each message has exactly one first field, so first_fields sums to the topic's message count.
    # The window partition size is bounded by the schemas in the registry.
    with_totals = per_schema.withColumn(
        "messages", F.sum("first_fields").over(Window.partitionBy("topic"))
    )
    return (
        with_totals.filter("field_name IS NOT NULL")
        .groupBy("topic", "field_name")
        .agg(
            F.sum("present").alias("present"),
            (F.max("messages") - F.sum("present")).alias("absent"),
            F.sum("null_values").alias("null_values"),
            F.count("*").alias("schema_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def check_keys(
    messages: DataFrame, registry: SchemaRegistry, key: str, key_type: str
) -> DataFrame:
    """Compare each decoded message key (``key_id``) with the key in its change event payload (``value_id``)."""
    key_schema = StructType.fromDDL(f"`{key}` {key_type}")
    with_keys = decode(messages, registry, key_schema, column="msg_key").selectExpr(
        *POSITION_COLUMNS,
        "msg_value",
        f"record.`{key}` AS key_id",
        "status = 'tombstone' AS _is_keyless",
    )
    decoded = decode(with_keys, registry, envelope_type(key_schema)).select(
        *POSITION_COLUMNS, "key_id", "_is_keyless", "record.*"
    )
    return decoded.withColumn("value_id", changed_key(key)).selectExpr(
        *POSITION_COLUMNS,
        "key_id",
        "value_id",
        """CASE WHEN _is_keyless THEN 'no_key' WHEN key_id IS NULL THEN 'bad_key' WHEN value_id IS NULL THEN 'key_only'
                WHEN key_id != value_id THEN 'mismatch' ELSE 'match' END AS verdict""",
    )


def batch_decode_counts(
    messages: DataFrame, offset_log: DataFrame, registry: SchemaRegistry
) -> DataFrame:
    """Return ``total``, ``successes`` and ``errors`` for each batch in an offset log. Tombstones count as successes."""
    counts = count_per_batch(
        validate(messages, registry),
        offset_log,
        total=F.lit(True),
        errors=F.isnotnull("error"),
    )
    return counts.selectExpr(
        "batch_id", "total", "total - errors AS successes", "errors"
    )


def recent_success_rate(
    messages: DataFrame, offset_log: DataFrame, registry: SchemaRegistry, batches: int
) -> DataFrame:
    """Compute the decode success rate over the last ``batches`` non-empty batches, decoding only their messages."""
    batch_sizes = count_per_batch(messages, offset_log, total=F.lit(True))
    recent_batches = (
        batch_sizes.filter("total > 0").orderBy(F.desc("batch_id")).limit(batches)
    )
    recent_log = offset_log.filter(
        F.col("batch_id") >= F.lit(recent_batches.agg(F.min("batch_id")).first()[0])
    )
    return summarize_decode_success(
        batch_decode_counts(
            filter_by_offset_ranges(messages, enclosing_ranges(recent_log)),
            recent_log,
            registry,
        )
    )


def summarize_decode_success(batch_counts: DataFrame) -> DataFrame:
    """Aggregate per-batch counts into the number of non-empty ``batches``, their totals and ``success_percent``.

    ``success_percent`` is null if there are no messages.
    """
    totals = batch_counts.filter("total > 0").selectExpr(
        "count(*) AS batches",
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("total", "successes", "errors")
        ),
    )
    percent_expr = "CAST(try_divide(CAST(successes AS DECIMAL(19, 0)) * 100, total) AS DECIMAL(5, 2))"
    return totals.withColumn("success_percent", F.expr(percent_expr))
