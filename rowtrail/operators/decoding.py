"""Decoding of framed Avro messages with each message's writer schema, for batch and streaming DataFrames.

Spark expressions parse the framing, look up the schema and apply the error mode. Only the payloads are sent to Python,
as Arrow batches, and nothing is shuffled unless there are too many schemas in use to ship with the tasks.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import lru_cache
from threading import Thread
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from rowtrail.functions import avro_blocks, avro_read, avro_text, avro_types
from rowtrail.functions.framing import (
    frame_payload,
    frame_schema_id,
    frame_status,
    to_lower_hex,
)
from rowtrail.session import register_pickle_by_value
from rowtrail.sources.registry import SchemaRegistry

log = logging.getLogger(__name__)

TEXT_FIELDS = MapType(StringType(), StringType())
ERROR_MODES = ("null", "skip", "raise")
FAILURE_STATUSES = ("too_short", "bad_magic", "unknown_schema", "bad_payload")
PREVIEW_BYTES = 20
OUTPUT_SCALARS = (BooleanType, NumericType, StringType, BinaryType)

register_pickle_by_value(
    avro_blocks.__name__,
    avro_read.__name__,
    avro_text.__name__,
    avro_types.__name__,
    __name__,
)


class OutputNames(NamedTuple):
    """The names of the columns that ``decode`` adds."""

    schema_id: str = "schema_id"
    status: str = "status"
    record: str = "record"
    error: str = "error"

    @classmethod
    def prefixed(cls, prefix: str, record: str = "record") -> "OutputNames":
        return cls(*(f"{prefix}{name}" for name in cls(record=record)))


def decode(
    messages: DataFrame,
    registry: SchemaRegistry,
    output_type: DataType | str = TEXT_FIELDS,
    *,
    column: str = "msg_value",
    errors: str = "null",
    names: OutputNames = OutputNames(),
) -> DataFrame:
    """Decode a binary column, adding ``schema_id``, ``status``, ``record`` and ``error`` under the given ``names``.

    Existing columns are preserved, so a key and a value can be decoded side by side. An output name that collides with
    an existing column raises ValueError. With ``output_type="string"`` the record is the whole message as JSON.

    ``output_type`` is the type of ``record``. By default it is a map from each top-level field to its string value.
    For a struct, fields match by name at every level: extra fields are dropped, numeric types are widened, any value
    can be read as a string, and a missing or incompatible field is null. Dates and times keep their raw numeric value.

    ``status`` is ``ok``, ``tombstone`` or one of FAILURE_STATUSES; only failures have an ``error``. ``errors="null"``
    keeps every row, ``"skip"`` keeps only the ``ok`` rows, and ``"raise"`` fails the job on any failure.
    """
    if errors not in ERROR_MODES:
        raise ValueError(f"errors must be one of {ERROR_MODES}, not {errors!r}")
    output_type = _validate_output_type(
        DataType.fromDDL(output_type) if isinstance(output_type, str) else output_type
    )
    if collisions := {name.lower() for name in names} & {
        name.lower() for name in messages.columns
    }:
        raise ValueError(
            f"the frame already has the columns {sorted(collisions)}; pass other names"
        )
    # To avoid collisions, temporary columns get more leading underscores than any input column.
    temp_prefix = "_" * (
        1 + max(len(name) - len(name.lstrip("_")) for name in messages.columns)
    )
    schema_json_col = f"{temp_prefix}schema_json"
    result_col = f"{temp_prefix}read"
    message = F.col(column)
    schema_id = _named(names.schema_id)
    framed = messages.withColumns(
        {names.schema_id: frame_schema_id(message), names.status: frame_status(message)}
    )
    if registry.held is None and not messages.isStreaming:
        registry = registry.narrowed_to(framed.select(schema_id.alias("schema_id")))
    framed, is_known = _with_writer_schema(
        framed, registry, names.schema_id, schema_json_col
    )
    decode_udf = _make_decoder_udf(
        {schema.schema_id: schema.schema_json for schema in registry.held or []},
        output_type,
    )
    decoded = (
        framed.withColumn(
            result_col,
            decode_udf(
                F.when(is_known, schema_id), schema_json_col, frame_payload(message)
            ),
        )
        .withColumns(_outcome_columns(message, is_known, F.col(result_col), names))
        .drop(result_col, schema_json_col)
    )
    return apply_error_mode(decoded, errors, names)


def validate(
    messages: DataFrame, registry: SchemaRegistry, column: str = "msg_value"
) -> DataFrame:
    """Add ``schema_id``, ``status`` and ``error`` as ``decode`` does, without building any record."""
    return decode(messages, registry, BooleanType(), column=column).drop("record")


def apply_error_mode(
    decoded: DataFrame, errors: str, names: OutputNames = OutputNames()
) -> DataFrame:
    """Apply an error mode to rows that were decoded in ``null`` mode."""
    status = _named(names.status)
    error = _named(names.error)
    if errors == "skip":
        return decoded.where(status == "ok")
    if errors == "raise":
        # Use a filter so the check stays in the plan even if the caller selects none of the decoded columns.
        error_message = F.concat_ws(": ", F.lit("undecodable message"), status, error)
        return decoded.where(
            F.when(error.isNull(), True).otherwise(F.raise_error(error_message))
        )
    return decoded


def log_outcomes(decoded: DataFrame) -> DataFrame:
    """Return the rows unchanged, with an observation that logs success and failure counts after the first action."""
    observation = Observation()
    observed = decoded.observe(
        observation,
        F.count_if(F.isnull("error")).alias("succeeded"),
        F.count("error").alias("failed"),
    )

    def log_metrics() -> None:
        # If the session ends without any action, there are no metrics to log.
        with suppress(Py4JError):
            log.info(
                "%(succeeded)d messages succeeded and %(failed)d failed",
                observation.get,
            )

    Thread(target=log_metrics, daemon=True).start()
    return observed


def failures(decoded: DataFrame, column: str = "msg_value") -> DataFrame:
    """Return the messages that failed to decode, with their raw bytes, length and a hex preview."""
    return decoded.where("error IS NOT NULL").select(*failure_columns(decoded, column))


def failure_columns(
    decoded: DataFrame, column: str = "msg_value"
) -> list[Column | str]:
    return [
        *(name for name in decoded.columns if name != "record"),
        F.octet_length(column).alias("value_bytes"),
        to_lower_hex(F.substring(column, 1, PREVIEW_BYTES)).alias("first_bytes_hex"),
    ]


def text_columns(names: Sequence[str]) -> list[Column]:
    """Extract one column per name from a ``record`` that was decoded as a map of strings."""
    return [F.try_element_at("record", F.lit(name)).alias(name) for name in names]


def _named(name: str) -> Column:
    return F.col(f"`{name}`")


def _with_writer_schema(
    framed: DataFrame,
    registry: SchemaRegistry,
    schema_id_col: str,
    schema_json_col: str,
) -> tuple[DataFrame, Column]:
    """Add the JSON of each schema not shipped with the tasks, and also return whether each row's schema is known."""
    if registry.held is None:
        schemas = registry.table.select(
            F.col("schema_id").alias(schema_id_col),
            F.col("schema_json").alias(schema_json_col),
        )
        joined = framed.join(schemas, schema_id_col, "left")
        return joined.select(
            *map(_named, framed.columns), schema_json_col
        ), F.isnotnull(schema_json_col)
    known_ids = ", ".join(str(schema.schema_id) for schema in registry.held)
    is_known = (
        F.expr(f"`{schema_id_col}` IN ({known_ids})") if known_ids else F.lit(False)
    )
    return framed.withColumn(schema_json_col, F.lit(None).cast("string")), is_known


def _outcome_columns(
    message: Column, is_known: Column, result: Column, names: OutputNames
) -> dict[str, Column]:
    """Build the final record, status and error columns from the framing status and the decoder UDF's result."""
    framing_status = _named(names.status)
    status = F.when(framing_status != "framed", framing_status).when(
        ~is_known, "unknown_schema"
    )
    error = (
        F.when(
            framing_status == "too_short",
            F.format_string("%d bytes cannot hold a header", F.octet_length(message)),
        )
        .when(
            framing_status == "bad_magic",
            F.format_string(
                "the first byte is 0x%s, not 0", F.hex(message.substr(1, 1))
            ),
        )
        .when(
            (framing_status == "framed") & ~is_known,
            F.format_string("schema %d is not registered", _named(names.schema_id)),
        )
    )
    return {
        names.record: result["record"],
        names.status: status.when(result["error"].isNull(), "ok").otherwise(
            "bad_payload"
        ),
        names.error: error.otherwise(result["error"]),
    }


def _validate_output_type(data_type: DataType) -> DataType:
    """Return the output type made nullable at every level. Raise TypeError if Avro cannot be decoded into it."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _validate_output_type(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_validate_output_type(data_type.elementType))
        case MapType(keyType=StringType()):
            return MapType(
                data_type.keyType, _validate_output_type(data_type.valueType)
            )
    if not isinstance(data_type, OUTPUT_SCALARS):
        raise TypeError(
            f"cannot decode into {data_type.simpleString()}; read the stored value and convert it afterwards"
        )
    return data_type


def _make_decoder_udf(
    cached_schemas: dict[int, str], output_type: DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a schema id, schema JSON (if not cached) and payload to a record and an error."""
    result_type = StructType(
        [StructField("record", output_type), StructField("error", StringType())]
    )
    arrow_result_type = to_arrow_type(result_type)

    def read_avro_bodies(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_schema = lru_cache(maxsize=256)(avro_types.load_schema)
        for schema_ids, schema_jsons, payloads in batches:
            ids = schema_ids.fill_null(-1).to_numpy()
            sort_indices = np.argsort(ids, kind="stable")
            groups = np.split(
                sort_indices, np.flatnonzero(np.diff(ids[sort_indices])) + 1
            )
            results = []
            for indices in groups:
                if not len(indices) or ids[indices[0]] < 0:
                    results.append(pa.nulls(len(indices), arrow_result_type))
                    continue
                schema_json = (
                    cached_schemas.get(ids[indices[0]])
                    or schema_jsons[indices[0]].as_py()
                )
                results.append(
                    _decode_schema_group(
                        payloads.take(indices),
                        schema_json,
                        load_schema,
                        arrow_result_type,
                    )
                )
            # Copying computes the null count of map keys, which Arrow needs to cast them to large strings.
            yield pa.concat_arrays([avro_read.restore_row_order(results, groups)])

    # Catalyst copies a deterministic UDF into every filter on its result, which would decode each message twice.
    return F.arrow_udf(read_avro_bodies, result_type).asNondeterministic()


def _decode_schema_group(
    payloads: pa.Array,
    schema_json: str,
    load_schema: Callable,
    result_type: pa.StructType,
) -> pa.Array:
    record_type = result_type.field("record").type
    try:
        records, errors = avro_read.decode_payloads(
            payloads, load_schema(schema_json), record_type
        )
    except avro_types.UnsupportedSchema as exc:
        records, errors = pa.nulls(len(payloads), record_type), pa.repeat(
            str(exc), len(payloads)
        )
    if errors.null_count < len(errors):
        records = records.take(
            pa.array(
                np.arange(len(payloads)),
                mask=errors.is_valid().to_numpy(zero_copy_only=False),
            )
        )
    return pa.StructArray.from_arrays([records, errors], fields=list(result_type))
