"""Tests for Avro decoding and encoding against the Apache Avro Java library and a row-by-row reference implementation.

The corrupt messages are synthetic test data.
"""

import json
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rowtrail.functions.avro_read import decode_payloads
from rowtrail.functions.avro_types import UnsupportedSchema, load_schema, spark_type
from rowtrail.operators.decoding import OutputNames, decode, failures
from rowtrail.operators.encoding import encode, with_schema_violation
from rowtrail.session import session_settings
from rowtrail.sources.registry import REGISTRY_SCHEMA, SchemaRegistry
from tests.support import avro
from tests.support.compare import assert_same_rows, create_df, collect_rows
from tests.support.odd_tables import EdgeCaseTables


def record(name, /, **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [{"name": key, "type": dtype} for key, dtype in fields.items()],
    }


def array(items):
    return {"type": "array", "items": items}


USER_V1 = record(
    "User", id="int", name="string", email="string", created_at=["null", "long"]
)
USER_V2 = record(
    "User", id="long", name="string", created_at=["null", "long"], tags=array("string")
)
ALL_TYPES = record(
    "shop.Everything",
    flag="boolean",
    small="int",
    large={"type": "long", "logicalType": "timestamp-micros"},
    single="float",
    double="double",
    text=["string", "null"],
    data="bytes",
    digest={"type": "fixed", "name": "Digest", "size": 3},
    colour={
        "type": "enum",
        "name": "Colour",
        "symbols": [f"C{number}" for number in range(70)],
    },
    price={"type": "bytes", "logicalType": "decimal", "precision": 28, "scale": 9},
    cost={
        "type": "fixed",
        "name": "Cost",
        "size": 17,
        "logicalType": "decimal",
        "precision": 12,
        "scale": 2,
    },
    home=record("Place", town="string", codes=array(["null", "int"])),
    visits={"type": "map", "values": array("shop.Place")},
    work=["null", "Place"],
)
MIXED = record(
    "Mixed",
    value=["null", "string", "long", "boolean", array("double")],
    inner=ALL_TYPES,
)
RECURSIVE = record("Node", next=["null", "Node"])
SCHEMAS = [
    (10, "user", 1, USER_V1),
    (11, "user", 2, USER_V2),
    (2**32 - 2, "all", 1, ALL_TYPES),
    (5, "loop", 1, RECURSIVE),
]

MESSAGES = [
    ("000000000a0206416e6e0c6140782e696f0280808982e2f58606", "ok"),
    ("000000000a810104c3a90000", "ok"),
    ("000000000b808080802004426f00040278027900", "ok"),
    (None, "tombstone"),
    ("", "tombstone"),
    ("000000", "too_short"),
    ("010000000a02", "bad_magic"),
    ("00ffffffff02", "unknown_schema"),
    ("000000000a020641", "bad_payload"),
    ("000000000a", "bad_payload"),
    ("000000000500", "bad_payload"),
]


def make_registry(spark, schemas, **options):
    rows = [(*entry[:3], json.dumps(entry[3])) for entry in schemas]
    return SchemaRegistry(create_df(spark, REGISTRY_SCHEMA, rows), **options)


@pytest.fixture(scope="module")
def registry(spark):
    return make_registry(spark, SCHEMAS)


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        (i, None if hex_value is None else bytes.fromhex(hex_value))
        for i, (hex_value, _) in enumerate(MESSAGES)
    ]
    return create_df(spark, "number int, msg_value binary", rows).coalesce(1)


def random_values(schema, count):
    generator = EdgeCaseTables([], seed=3)
    resolved_schema = avro.resolve_schema(schema)
    return [generator.value(resolved_schema) for _ in range(count)]


def round_trip_with_java(spark, schema, payload):
    java = spark._jvm.org.apache.avro
    parsed = java.Schema.Parser().parse(json.dumps(schema))
    output = spark._jvm.java.io.ByteArrayOutputStream()
    value = java.generic.GenericDatumReader(parsed).read(
        None, java.io.DecoderFactory.get().binaryDecoder(payload, None)
    )
    java.generic.GenericDatumWriter(parsed).write(
        value, java.io.EncoderFactory.get().directBinaryEncoder(output, None)
    )
    return bytes(output.toByteArray())


@pytest.mark.parametrize(
    "max_held", [100, 1], ids=["shipped registry", "joined registry"]
)
def test_decode_sets_status_and_uses_writer_schema_per_message(
    spark, messages, max_held
):
    registry = make_registry(spark, SCHEMAS, max_held=max_held)
    rows = collect_rows(
        decode(messages, registry, registry.combined_type("user")).orderBy("number")
    )
    assert [row["status"] for row in rows] == [status for _, status in MESSAGES]
    assert [bool(row["error"]) for row in rows] == [
        status not in ("ok", "tombstone") for _, status in MESSAGES
    ]
    assert rows[7]["schema_id"] == 2**32 - 1
    assert [row["record"] for row in rows] == [
        {
            "id": 1,
            "name": "Ann",
            "email": "a@x.io",
            "created_at": 1704067200000000,
            "tags": None,
        },
        {"id": -65, "name": "é", "email": "", "created_at": None, "tags": None},
        {
            "id": 2**32,
            "name": "Bo",
            "email": None,
            "created_at": None,
            "tags": ["x", "y"],
        },
        *[None] * 8,
    ]


@pytest.mark.parametrize(
    "setting, value", [("maxRecordsPerBatch", "1"), ("useLargeVarTypes", "true")]
)
def test_decode_is_independent_of_arrow_batch_settings(
    spark, messages, registry, setting, value
):
    expected = collect_rows(decode(messages, registry))
    with session_settings(spark, {f"spark.sql.execution.arrow.{setting}": value}):
        assert_same_rows(decode(messages, registry), expected)


def test_fields_incompatible_with_output_type_are_null(messages, registry):
    decoded_df = decode(
        messages,
        registry,
        "id int, name bigint, created_at double, tags string",
        errors="skip",
    )
    expected = [
        (1, None, 1704067200000000.0, None),
        (-65, None, None, None),
        (None, None, None, '["x","y"]'),
    ]
    assert_same_rows(decoded_df.select("record.*"), expected)


def test_raise_mode_fails_even_if_no_decoded_column_is_used(messages, registry):
    with pytest.raises(
        SparkRuntimeException, match="bad_magic: the first byte is 0x01"
    ):
        decode(messages.where("number IN (0, 6)"), registry, errors="raise").select(
            "number"
        ).count()
    assert decode(messages.where("number < 5"), registry, errors="raise").count() == 5


def test_failures_preserve_raw_bytes(messages, registry):
    expected = [
        (bytes.fromhex(hex_value), len(hex_value) // 2, hex_value)
        for hex_value, _ in MESSAGES[5:]
    ]
    assert_same_rows(
        failures(decode(messages, registry)),
        expected,
        ["msg_value", "value_bytes", "first_bytes_hex"],
    )


def test_rejects_invalid_arguments(messages, registry):
    with pytest.raises(ValueError, match="errors must be"):
        decode(messages, registry, errors="ignore")
    with pytest.raises(TypeError, match="timestamp"):
        decode(messages, registry, "created_at timestamp")
    with pytest.raises(LookupError):
        registry.by_subject("user", 3)
    for schema in (RECURSIVE, record("Endless", items=array("null"))):
        with pytest.raises(UnsupportedSchema):
            load_schema(json.dumps(schema))


def test_all_types_match_reference_encoding_and_round_trip(spark, registry):
    schema = registry.by_subject("all")
    values = random_values(ALL_TYPES, 60)
    for bits, value in enumerate(values):
        value.update(large=(-1) ** bits * 2 ** (bits + 3), text="é" * bits**2 * 3)
    df = create_df(
        spark,
        f"number int, value {schema.spark_type.simpleString()}",
        enumerate(values),
    )
    encoded_df = encode(df.repartition(2), F.col("value"), schema)
    for row in collect_rows(decode(encoded_df, registry, schema.spark_type)):
        payload = avro.write(values[row["number"]], avro.resolve_schema(ALL_TYPES))
        assert row["msg_value"] == avro.frame_message(schema.schema_id, payload)
        assert row["record"] == row["value"]


def test_reference_encoder_matches_java_library(spark):
    for value in random_values(MIXED, 20):
        # Java stores map entries in hash order, so keep at most one entry.
        value["inner"]["visits"] = dict(list(value["inner"]["visits"].items())[:1])
        multi_block, single_block = (
            avro.write(value, avro.resolve_schema(MIXED), block_size)
            for block_size in (2, 0)
        )
        assert round_trip_with_java(spark, MIXED, multi_block) == single_block


def test_missing_columns_use_defaults_and_schema_violations_report_field_path(spark):
    schema = record(
        "Row",
        id="int",
        place=["null", record("Place", town="string", tags=array("string"))],
    )
    defaults = [
        ("note", ["string", "null"], "it's"),
        ("raw", "bytes", "\xff"),
        ("more", {"type": "map", "values": "int"}, {"a": 1}),
    ]
    schema["fields"] += [
        {"name": name, "type": dtype, "default": default}
        for name, dtype, default in defaults
    ]
    registered_schema = make_registry(spark, [(1, "row", 1, schema)]).by_id(1)
    places = [None, None, {"town": None, "tags": []}, {"town": "", "tags": ["a", None]}]
    df = create_df(
        spark,
        "id bigint, place struct<town string, tags array<string>>",
        zip([1, 2**31, 3, 4], places),
    )
    record_col = F.struct("id", "place")
    assert_same_rows(
        with_schema_violation(
            encode(df, record_col, registered_schema), record_col, registered_schema
        ),
        [
            (
                avro.frame_message(
                    1,
                    avro.write({"id": 1, "raw": b"\xff"}, avro.resolve_schema(schema)),
                ),
                None,
            ),
            (None, "$.id"),
            (None, "$.place.town"),
            (None, "$.place.tags"),
        ],
        ["msg_value", "misfit"],
    )
    with pytest.raises(TypeError, match="no column and no default"):
        encode(df, F.struct("place"), registered_schema)


BODIES = [
    avro.write(value, avro.resolve_schema(MIXED), number % 3)
    for number, value in enumerate(random_values(MIXED, 30))
]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.integers(), st.sampled_from([1, 15]))
def test_corrupt_payloads_match_reference_decoder_in_small_and_large_batches(
    seed, copies
):
    rng, payloads = random.Random(seed), list(BODIES)
    for payload in BODIES * copies:
        start = rng.randrange(len(payload))
        noise = rng.randbytes(rng.choice([0, 1, 1, 3]))
        end = start + rng.choice([1, 1, 999])
        payloads.append(payload[:start] + noise + payload[end:])
    rng.shuffle(payloads)
    schema = load_schema(json.dumps(MIXED))
    text_records, errors = decode_payloads(
        pa.array(payloads), schema, pa.map_(pa.string(), pa.string())
    )
    typed_records, typed_errors = decode_payloads(
        pa.array(payloads), schema, to_arrow_type(spark_type(schema))
    )
    typed_records.validate(full=True)
    assert typed_errors == errors
    for payload, text_record, error in zip(
        payloads, text_records.to_pylist(), errors.to_pylist()
    ):
        status, _, value = avro.decode_message(
            avro.frame_message(1, payload), {1: avro.resolve_schema(MIXED)}
        )
        assert (error is None) == (status == "ok")
        # The reference implementation cannot produce the shortest representation of arbitrary 32-bit floats.
        if status == "ok" and value["inner"]["single"] in (0.5, -3.0):
            assert text_record == [
                (name, avro.as_text(item)) for name, item in value.items()
            ]


def test_floats_decode_to_shortest_string_without_exponent():
    cases = {
        0.1: "0.1",
        3.0: "3.0",
        1e20: "100000000000000000000.0",
        float("nan"): "NaN",
        float("-inf"): "-Infinity",
    }
    for dtype in ("float", "double"):
        payloads = pa.array([avro.write(number, {"type": dtype}) for number in cases])
        assert decode_payloads(payloads, load_schema(f'"{dtype}"'), pa.string())[
            0
        ].to_pylist() == list(cases.values())


def test_decimal_overflow_is_null_as_decimal_and_preserved_as_string():
    schema = {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}
    number = "-" + "7" * 6000 + ".25"
    payloads = pa.array([avro.write(Decimal(number), schema)])
    parsed_schema = load_schema(json.dumps(schema))
    assert decode_payloads(payloads, parsed_schema, pa.decimal128(4, 2))[
        0
    ].to_pylist() == [None]
    assert decode_payloads(payloads, parsed_schema, pa.string())[0].to_pylist() == [
        number
    ]


def test_decodes_large_array_and_rejects_oversized_block_count():
    schema = array("string")
    words = [f"word {number}" for number in range(200_000)]
    payloads = pa.array(
        [
            avro.write_long(2**60) + b"\0",
            avro.write(words, avro.resolve_schema(schema), block_size=3),
        ]
    )
    records, errors = decode_payloads(
        payloads, load_schema(json.dumps(schema)), pa.list_(pa.string())
    )
    assert records[1].as_py() == words and errors.is_valid().to_pylist() == [
        True,
        False,
    ]


def test_utf8_sequence_split_across_two_messages_is_invalid_in_both():
    _, errors = decode_payloads(
        pa.array([b"\x02\xc3", b"\x02\xa9"]), load_schema('"string"'), pa.string()
    )
    assert errors.to_pylist() == ["invalid UTF-8"] * 2


def test_error_message_is_independent_of_batch_size():
    schema = load_schema(
        json.dumps(record("Tagged", tags=array(["null", "string"]), last="int"))
    )
    for payload in (
        b"\x04\x02\x7f",
        b"\x02\x08\x00\x00",
        b"\x02\x02\x02\xff\x00\x00",
        b"\x7e\x00",
        b"\x00",
    ):
        errors = {
            decode_payloads(pa.array([payload] * size), schema, pa.string())[1][
                0
            ].as_py()
            for size in (1, 63, 64, 200)
        }
        assert len(errors) == 1 and None not in errors


@pytest.mark.parametrize(
    "max_held", [100, 1], ids=["shipped registry", "joined registry"]
)
def test_custom_output_names_avoid_collisions_with_input_columns(
    spark, messages, max_held
):
    registry = make_registry(spark, SCHEMAS, max_held=max_held)
    columns = ["status", "record", "schema_id", "_read", "__read"]
    df = messages.withColumns({name: F.lit(name) for name in columns}).withColumn(
        "copy", F.col("msg_value")
    )
    with pytest.raises(ValueError, match="already has"):
        decode(df, registry)
    typed_df = decode(df, registry, "name string", names=OutputNames.prefixed("typed "))
    result_df = decode(
        typed_df,
        registry,
        column="copy",
        errors="skip",
        names=OutputNames.prefixed("text_"),
    )
    assert result_df.columns == [
        *df.columns,
        *OutputNames.prefixed("typed "),
        *OutputNames.prefixed("text_"),
    ]
    expected = [(*columns, name, name) for name in ("Ann", "é", "Bo")]
    assert_same_rows(
        result_df.selectExpr(
            *columns, "`typed record`.name AS typed", "text_record.name AS text"
        ),
        expected,
    )


def test_large_registry_avoids_join_when_few_schemas_are_used(spark, messages):
    unused_schemas = [
        (1000 + version, "other", version, USER_V1) for version in range(20)
    ]
    decoded_df = decode(
        messages, make_registry(spark, SCHEMAS + unused_schemas, max_held=10)
    )
    assert "Join" not in decoded_df._jdf.queryExecution().executedPlan().toString()
    assert [row["status"] for row in collect_rows(decoded_df.orderBy("number"))] == [
        status for _, status in MESSAGES
    ]
