"""Encoding of rows as framed Avro messages, using only built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.avro_write import build_encode_sql, build_validation_sql
from rowtrail.functions.framing import frame_header
from rowtrail.sources.registry import RegisteredSchema


def encode(
    df: DataFrame, record: Column, schema: RegisteredSchema, into: str = "msg_value"
) -> DataFrame:
    """Add a column with the struct ``record`` encoded as a framed message using a registered schema.

    Fields match by name. Those missing from the schema are dropped, and those missing from the struct use its default.
    Times must already be numeric (see ``envelopes.row_image``). The message is null if the record is null or violates
    the schema, such as a null in a non-nullable field; ``with_schema_violation`` identifies the field.
    """
    staged = df.withColumn(into, record)
    payload_sql = build_encode_sql(
        schema.avro_type, f"`{into}`", staged.schema[into].dataType
    )
    return staged.withColumn(
        into, F.concat(F.lit(frame_header(schema.schema_id)), F.expr(payload_sql))
    )


def with_schema_violation(
    df: DataFrame, record: Column, schema: RegisteredSchema, into: str = "misfit"
) -> DataFrame:
    """Add the path of the first field of ``record`` that violates the schema, or null if all fields are valid."""
    staged = df.withColumn(into, record)
    validation_sql = build_validation_sql(
        schema.avro_type, f"`{into}`", staged.schema[into].dataType, "$"
    )
    return staged.withColumn(into, F.expr(validation_sql))
