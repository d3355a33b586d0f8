"""CDC envelopes: ``before`` and ``after`` row images with an ``op``, a capture time and a ``source``."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtrail.functions.times import from_epoch_micros, from_epoch_millis
from rowtrail.operators.decoding import decode, failure_columns
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import ARRIVAL_ORDER

# Source metadata of a change event; ``ts_ms`` is the commit time at the source.
SOURCE_TYPE = (
    StructType()
    .add("version", StringType())
    .add("connector", StringType())
    .add("name", StringType())
    .add("ts_ms", LongType())
    .add("db", StringType())
    .add("schema", StringType())
    .add("table", StringType())
)
TABLE_COLUMNS = ("source_schema", "source_table")


@dataclass(frozen=True)
class RowShape:
    """Describes how to interpret the fields of a row image.

    Attributes:
        keys: the fields that identify a row.
        time_fields: the fields that hold timestamps in epoch microseconds.
        fields: the fields to decode. By default, every field of every registered version.
    """

    keys: tuple[str, ...]
    time_fields: tuple[str, ...] = ()
    fields: tuple[str, ...] | None = None


def envelope_type(
    row_type: StructType, source_type: StructType | None = None
) -> StructType:
    """Build the type to decode envelopes into. Without ``source_type``, ``source`` is validated but not returned."""
    base_type = (
        StructType()
        .add("before", row_type)
        .add("after", row_type)
        .add("op", StringType())
        .add("ts_ms", LongType())
    )
    return base_type if source_type is None else base_type.add("source", source_type)


def registered_row_type(
    registry: SchemaRegistry, subject: str, spec: RowShape
) -> StructType:
    """Return the row image type, merged across all versions of an envelope subject."""
    row_type = registry.combined_type(subject)["after"].dataType
    return (
        row_type
        if spec.fields is None
        else StructType([row_type[name] for name in spec.fields])
    )


def changed_key(name: str) -> Column:
    """Return a key field from the after image, falling back to the before image."""
    return F.coalesce(f"after.`{name}`", f"before.`{name}`").alias(name)


def table_columns() -> list[Column]:
    """Return the schema and name of a change's source table, aliased as TABLE_COLUMNS."""
    return [
        F.col("source.schema").alias("source_schema"),
        F.col("source.table").alias("source_table"),
    ]


def flatten_changes(
    envelopes: DataFrame,
    spec: RowShape,
    keep: Sequence[Column | str] = (),
    time_field: str = "ts_ms",
) -> DataFrame:
    """Flatten each envelope into its key, new attributes, ``operation``, ``cdc_timestamp`` and the ``keep`` columns.

    Attributes come only from the after image, so they are null for a delete. ``time_field`` holds epoch milliseconds;
    pass ``source.ts_ms`` to use the source commit time instead of the capture time.
    """
    fields = []
    for name in envelopes.schema["after"].dataType.names:
        value = changed_key(name) if name in spec.keys else F.col(f"after.`{name}`")
        fields.append(
            from_epoch_micros(value).alias(name) if name in spec.time_fields else value
        )
    return envelopes.select(
        *fields,
        F.col("op").alias("operation"),
        from_epoch_millis(F.col(time_field)).alias("cdc_timestamp"),
        *keep,
    )


def decode_changes(
    messages: DataFrame,
    registry: SchemaRegistry,
    subject: str,
    spec: RowShape,
    with_lsn: bool = False,
) -> DataFrame:
    """Decode and flatten a CDC topic into one row per message, with its position and broker timestamp.

    ``failure`` is null unless the message is undecodable, in which case it holds the message and the error.
    ``with_lsn`` adds ``lsn``, the change's position in the source's transaction log.

    If the subject is not registered, its messages are reported as ordinary failures. A change that still decodes
    means the subject name is wrong, and fails the job.
    """
    is_registered = registry.has_subject(subject)
    fallback_type = StructType([StructField(key, StringType()) for key in spec.keys])
    row_type = (
        registered_row_type(registry, subject, spec) if is_registered else fallback_type
    )
    output_type = envelope_type(
        row_type, StructType().add("lsn", LongType()) if with_lsn else None
    )
    before_key_field = StructField(
        "before", StructType([row_type[key] for key in spec.keys])
    )
    decoded = decode(
        messages, registry, StructType([before_key_field, *output_type.fields[1:]])
    )
    if not is_registered:
        subject_error = F.raise_error(
            f"the topic's changes are not registered under the subject {subject}"
        )
        decoded = decoded.filter(
            F.when(F.isnull("record.op"), True).otherwise(subject_error)
        )
    failure = F.when(F.isnotnull("error"), F.struct(*failure_columns(decoded))).alias(
        "failure"
    )
    keep = [*ARRIVAL_ORDER, *(["source.lsn"] if with_lsn else []), "failure"]
    return flatten_changes(
        decoded.select("record.*", *ARRIVAL_ORDER, failure), spec, keep
    )


def split_key_changes(envelopes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a delete of the old key for each update that changed the key, so that the old key's version is closed."""
    old_key = F.struct(*(f"before.`{key}`" for key in keys))
    new_key = F.struct(*map(changed_key, keys))
    is_key_change = (F.col("op") == "u") & F.isnotnull("before") & (old_key != new_key)
    deletes_old_key = F.col("_retires")
    return (
        envelopes.withColumn(
            "_retires",
            F.explode(
                F.when(is_key_change, F.lit([True, False])).otherwise(F.lit([False]))
            ),
        )
        .withColumns(
            {
                "op": F.when(deletes_old_key, "d").otherwise(F.col("op")),
                "after": F.when(~deletes_old_key, F.col("after")),
            }
        )
        .drop("_retires")
    )


def row_image(df: DataFrame) -> Column:
    """Build a struct of each row in wire format, with timestamps as epoch microseconds and dates as epoch days."""

    def to_wire_format(field: StructField) -> Column:
        match field.dataType:
            case TimestampType():
                return F.unix_micros(field.name)
            case TimestampNTZType():
                return F.expr(
                    f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', `{field.name}`)"
                )
            case DateType():
                return F.unix_date(field.name)
        return F.col(field.name)

    return F.struct(*(to_wire_format(field).alias(field.name) for field in df.schema))


def to_snapshot_envelopes(
    df: DataFrame, schema: str, table: str, snapshot_time: datetime
) -> DataFrame:
    """Convert the rows of a table's initial snapshot into ``r`` (read) envelopes."""
    images = df.select(row_image(df).alias("after"))
    ts_ms = F.unix_millis(F.lit(snapshot_time)).alias("ts_ms")
    return images.select(
        F.lit(None).cast(images.schema["after"].dataType).alias("before"),
        "after",
        F.lit("r").alias("op"),
        ts_ms,
        F.struct(
            ts_ms, F.lit(schema).alias("schema"), F.lit(table).alias("table")
        ).alias("source"),
    )


def capture_changes(
    envelopes: DataFrame,
    included_tables: Collection[tuple[str, str]],
    topic_prefix: str,
    skipped: Collection[str] = (),
) -> DataFrame:
    """Filter changes to the listed ``(schema, table)`` pairs, drop ``skipped`` operations and add the ``topic``."""
    schema = F.col("source.schema")
    table = F.col("source.table")
    is_included = F.lit(False)
    for name in sorted({name for name, _ in included_tables}):
        is_included |= (schema == name) & table.isin(
            [
                table_name
                for schema_name, table_name in included_tables
                if schema_name == name
            ]
        )
    filtered = envelopes.filter(is_included)
    if skipped:
        filtered = filtered.filter(F.isnull("op") | ~F.col("op").isin(*skipped))
    return filtered.withColumn(
        "topic", F.concat_ws(".", F.lit(topic_prefix), schema, table)
    )
