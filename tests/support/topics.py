"""A small file-backed CDC topic and its schema registry. All messages are synthetic test data."""

import json

from rowtrail.sources.registry import REGISTRY_SCHEMA
from rowtrail.sources.topics import MESSAGE_SCHEMA
from tests.support import avro
from tests.support.compare import at, create_df


def envelope_schema(**row_fields):
    row = {
        "type": "record",
        "name": "Row",
        "fields": [{"name": n, "type": t} for n, t in row_fields.items()],
    }
    source = {
        "type": "record",
        "name": "Source",
        "fields": [{"name": "lsn", "type": "long"}],
    }
    fields = {
        "before": ["null", row],
        "after": ["null", "Row"],
        "source": source,
        "op": "string",
        "ts_ms": "long",
    }
    return {
        "type": "record",
        "name": "Envelope",
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }


class FakeTopic:
    """A fake ``shop`` topic that encodes messages with the latest registered schema version."""

    name, subject = "shop", "shop-value"

    def __init__(self, spark, folder):
        self.spark = spark
        self.location = str(folder / "topic")
        self.registry = str(folder / "registry")
        self.version = 0
        self.schema = None
        self.offset = 0
        (folder / "topic").mkdir()

    def register(self, **row_fields):
        self.version, self.schema = self.version + 1, envelope_schema(**row_fields)
        row = (self.version, self.subject, self.version, json.dumps(self.schema))
        create_df(self.spark, REGISTRY_SCHEMA, [row]).write.mode("append").parquet(
            self.registry
        )

    def change(self, lsn, op, **row):
        envelope = {
            "before" if op == "d" else "after": row or None,
            "source": {"lsn": lsn},
            "op": op,
            "ts_ms": lsn,
        }
        return avro.frame_message(
            self.version, avro.write(envelope, avro.resolve_schema(self.schema))
        )

    def send(self, *values):
        rows = [
            (None, value, self.name, 0, offset, at(offset), 0)
            for offset, value in enumerate(values, self.offset)
        ]
        self.offset += len(values)
        create_df(self.spark, MESSAGE_SCHEMA, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.location)
