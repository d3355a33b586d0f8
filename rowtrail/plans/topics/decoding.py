"""Batch decoding and encoding of framed Avro messages."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.functions.framing import (
    frame_payload,
    frame_magic,
    frame_schema_id,
    frame_status,
    key_text,
    to_lower_hex,
)
from rowtrail.functions.times import from_epoch_micros
from rowtrail.jobs.export import export_topic
from rowtrail.jobs.quarantine import QuarantiningDecoder
from rowtrail.operators.decoding import (
    OutputNames,
    apply_error_mode,
    decode,
    failures,
    log_outcomes,
    validate,
)
from rowtrail.operators.encoding import encode
from rowtrail.operators.envelopes import (
    SOURCE_TYPE,
    changed_key,
    envelope_type,
    row_image,
)
from rowtrail.operators.topic_health import check_keys
from rowtrail.plans.dataset import CHANGE_SUBJECT, CUSTOMER_SPEC, IMAGE_SCHEMA, Dataset
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import MESSAGE_KEY, POSITION_COLUMNS
from rowtrail.tables.versioned import Table


def frame_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each application message into magic byte, schema ID and payload, and report its frame status."""
    value = F.col("msg_value")
    messages = Dataset(spark, sf_dir).read("app_topics")
    return messages.select(
        *MESSAGE_KEY,
        frame_status(value).alias("status"),
        frame_magic(value).alias("magic"),
        frame_schema_id(value).alias("schema_id"),
        to_lower_hex(frame_payload(value)).alias("body_hex"),
    )


def decode_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each CDC message into its five envelope fields, which are all null for tombstones and failures."""
    dataset = Dataset(spark, sf_dir)
    target_schema = envelope_type(StructType.fromDDL(IMAGE_SCHEMA), SOURCE_TYPE)
    return decode(
        dataset.change_topic.read(spark), dataset.registry, target_schema
    ).select(*POSITION_COLUMNS, "record.*")


def decode_evolving_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the after image of each change, with the columns from all versions of the source schema."""
    dataset = Dataset(spark, sf_dir)
    target_schema = StructType(
        [dataset.registry.combined_type(CHANGE_SUBJECT)["after"]]
    )
    decoded = decode(
        dataset.change_topic.read(spark), dataset.registry, target_schema
    ).filter("record.after IS NOT NULL")
    after_images = decoded.join(dataset.registry.listing(), "schema_id").select(
        *POSITION_COLUMNS, F.col("version").alias("schema_version"), "record.after.*"
    )
    return after_images.withColumns(
        {name: from_epoch_micros(F.col(name)) for name in CUSTOMER_SPEC.time_fields}
    )


def batch_inferred_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the entire events topic into typed columns derived from the registered schema with ID 1."""
    dataset = Dataset(spark, sf_dir)
    decoded = decode(
        dataset.app_topic("events-topic").read(spark),
        dataset.registry,
        dataset.registry.by_id(1).spark_type,
    )
    return decoded.select(
        *POSITION_COLUMNS, key_text(F.col("msg_key")).alias("event_key"), "record.*"
    )


def decode_nested_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode invoices containing decimals, fixed bytes and reused named types into one row per invoice line."""
    dataset = Dataset(spark, sf_dir)
    subject = "my-topic-Invoice"
    schema_ids = [schema.schema_id for schema in dataset.registry.versions(subject)]
    messages = (
        dataset.app_topic("my-topic")
        .read(spark)
        .filter(frame_schema_id(F.col("msg_value")).isin(schema_ids))
    )
    invoices = decode(
        messages,
        dataset.registry,
        dataset.registry.combined_type(subject),
        errors="skip",
    )
    return invoices.select(
        *POSITION_COLUMNS,
        "record",
        F.posexplode_outer("record.lines").alias("index", "line"),
    ).select(
        *POSITION_COLUMNS,
        F.expr("coalesce(index + 1, 0)").alias("line_no"),
        "record.invoice_no",
        "record.total",
        to_lower_hex("record.digest").alias("digest_hex"),
        F.col("record.bill_to.town").alias("bill_town"),
        F.col("record.ship_to.town").alias("ship_town"),
        "line.sku",
        "line.qty",
    )


def decode_errors_skip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return successfully decoded events. Tombstones and failures are dropped and their counts logged."""
    dataset = Dataset(spark, sf_dir)
    messages = dataset.app_topic("events-topic").read(spark)
    decoded = decode(
        messages, dataset.registry, "event_id bigint, customer_id bigint, kind string"
    )
    return apply_error_mode(log_outcomes(decoded), "skip").select(
        *POSITION_COLUMNS, "record.*"
    )


def decode_errors_raise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether strict decoding succeeds on each application topic, with and without its invalid messages."""
    dataset = Dataset(spark, sf_dir)
    messages = dataset.read("app_topics").select("topic", "msg_value")
    outcomes = []
    for (topic,) in messages.select("topic").distinct().toLocalIterator():
        topic_messages = messages.filter(F.col("topic") == topic)
        valid_messages = (
            validate(topic_messages, dataset.registry)
            .filter("error IS NULL")
            .select(*messages.columns)
        )
        for run, df in (("all", topic_messages), ("clean", valid_messages)):
            outcomes.append((topic, run, *_try_strict_decode(df, dataset.registry)))
    schema = "topic string, run string, failed boolean, records bigint, null_records bigint, error string"
    return spark.createDataFrame(outcomes, schema)


def _try_strict_decode(
    messages: DataFrame, registry: SchemaRegistry
) -> tuple[bool, int | None, int | None, str | None]:
    # Every field is validated, but no values are built because the target schema selects none of the fields.
    decoded = decode(messages, registry, "`no field` boolean", errors="raise")
    try:
        return (
            False,
            *decoded.agg(F.count("*"), F.count_if(F.isnull("record"))).first(),
            None,
        )
    except SparkRuntimeException as exc:
        if exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        return True, None, None, exc.getMessageParameters()["errorMessage"]


def decode_error_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert undecodable CDC messages into a quarantine table and return each with its error."""
    dataset = Dataset(spark, sf_dir)
    failed_messages = failures(
        validate(dataset.change_topic.read(spark), dataset.registry)
    )
    snapshot = (
        Table(spark, dataset.output("quarantine"), MESSAGE_KEY)
        .latest()
        .upsert(failed_messages)
    )
    return snapshot.rows().select(
        *POSITION_COLUMNS,
        "kafka_timestamp",
        "status",
        "value_bytes",
        "first_bytes_hex",
        "error",
    )


def quarantine_reprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the CDC topic with version 1 schemas only, then reprocess the quarantine with the full registry."""
    dataset = Dataset(spark, sf_dir)
    target_schema = envelope_type(StructType.fromDDL("id bigint"))
    decoder = QuarantiningDecoder(
        spark, target_schema, dataset.output("decoded"), dataset.output("quarantine")
    )
    decoder.ingest(
        dataset.change_topic.read(spark),
        SchemaRegistry(dataset.registry.table.filter("version = 1")),
    )
    decoder.reprocess(dataset.registry)

    outcome = F.expr("IF(was_quarantined, 'recovered', 'first_pass')").alias("outcome")
    records = decoder.decoded.read().select(*POSITION_COLUMNS, outcome, "record.*")
    decoded = records.select(
        *POSITION_COLUMNS, "outcome", changed_key("id"), F.col("op").alias("operation")
    )
    quarantined = decoder.quarantine.read().select(
        *POSITION_COLUMNS, F.lit("quarantined").alias("outcome")
    )
    return decoded.unionByName(quarantined, allowMissingColumns=True)


def decode_message_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each CDC message's key matches the customer ID in its value."""
    dataset = Dataset(spark, sf_dir)
    return check_keys(
        dataset.change_topic.read(spark), dataset.registry, "id", "bigint"
    )


def decode_topic_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each CDC message's key and value to JSON, each with its decode status and schema ID."""
    dataset = Dataset(spark, sf_dir)
    messages = dataset.change_topic.read(spark)
    columns = []
    for part in ("key", "value"):
        names = OutputNames.prefixed(f"{part}_", record="json")
        messages = decode(
            messages, dataset.registry, "string", column=f"msg_{part}", names=names
        )
        messages = messages.replace("tombstone", "absent", names.status)
        columns += [names.status, names.schema_id, names.record]
    return messages.select(*POSITION_COLUMNS, "kafka_timestamp", *columns)


def export_analytics_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the analytics topic to Parquet with string columns and return the exported data."""
    dataset = Dataset(spark, sf_dir)
    messages = dataset.app_topic("analytics-events").read(spark)
    return export_topic(
        messages, dataset.registry, "analytics-events-value", dataset.output("export")
    )


def encode_framed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each source customer as a framed message using version 2 of the user schema, returned as hex."""
    dataset = Dataset(spark, sf_dir)
    customers = dataset.read("source_customers")
    encoded = encode(
        customers,
        row_image(customers),
        dataset.registry.by_subject("users-topic-value", 2),
    )
    return encoded.select("id", to_lower_hex("msg_value").alias("value_hex"))
