"""Generate a small edge-case dataset that is far dirtier than the stored datasets but preserves their invariants.

All rows, names and corrupt messages are synthetic. Low key cardinality and coarse timestamps make ties, overlaps and
out-of-order timestamps common. One hot key accounts for about a third of every table.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import avro
from tests.support.compare import EPOCH, at

SECONDS_PER_DAY = 86_400
NAMES = [
    "",
    " ",
    "John",
    "john",
    "Johnson",
    'q"uo\\te',
    "line\nbreak\t\x01",
    "é",
    "é",
    "かな",
    "😀",
    "￮",
]
EMAILS = [
    "",
    " ",
    "a@x.test",
    "A@X.test ",
    "É@x.test",
    "é@x.test",
    *(f"{number}@x.test" for number in range(60)),
]
OPERATIONS = [*"cccrruuuuuuuddd", "m", "U", " u", ""]
MICROS = [0, -1, 1_735_689_600_123_456, -86_400_000_001, 2**62, -(2**63)]
APP_SUBJECTS = {
    "users-topic": "users-topic-value",
    "events-topic": "events-topic-value",
    "analytics-events": "analytics-events-value",
    "my-topic": "my-topic-",
}


class EdgeCaseTables:
    def __init__(self, registry, seed):
        self.random = random.Random(seed)
        self.registry = registry
        self.schemas = {
            row["schema_id"]: avro.resolve_schema(json.loads(row["schema_json"]))
            for row in registry
        }

    def maybe(self, value, null_rate=0.1):
        return None if self.random.random() < null_rate else value

    def key(self, upper_bound=12):
        return (
            7 if self.random.random() < 0.33 else self.random.randrange(-2, upper_bound)
        )

    def operation(self):
        return "t" if self.random.random() < 0.02 else self.random.choice(OPERATIONS)

    def contact(self, null_rate=0.1):
        choice = self.random.choice
        return {
            "name": self.maybe(choice(NAMES), null_rate),
            "email": self.maybe(choice(EMAILS), null_rate),
        }

    def row_times(self):
        timestamps = [None, at(0), EPOCH - timedelta(microseconds=1)]
        return {
            "created_at": self.random.choice(timestamps),
            "updated_at": self.random.choice(timestamps),
        }

    def image(self, null_rate):
        timestamps = {
            name: self.maybe(self.random.choice(MICROS))
            for name in ("created_at", "updated_at")
        }
        return self.maybe(
            {
                "id": self.maybe(self.key(), null_rate),
                **self.contact(null_rate),
                **timestamps,
            },
            0.2,
        )

    def value(self, node):
        choice = self.random.choice
        if isinstance(node, list):
            return self.value(choice(node))
        if node.get("logicalType") == "decimal":
            return Decimal(
                choice([0, -1, 127, 128, -128, -129, 10 ** node["precision"] - 1])
            ).scaleb(-node["scale"])
        match node["type"]:
            case "record":
                return {
                    field["name"]: self.value(field["type"]) for field in node["fields"]
                }
            case "array":
                return [self.value(node["items"]) for _ in range(choice([0, 1, 5]))]
            case "map":
                return {
                    name: self.value(node["values"])
                    for name in self.random.sample(NAMES, choice([0, 1, 5]))
                }
            case "enum":
                return choice(node["symbols"])
            case "fixed" | "bytes":
                return self.random.randbytes(node.get("size", choice([0, 3])))
        values_by_type = {
            "null": [None],
            "boolean": [True, False],
            "int": [0, -65, 2**31 - 1, -(2**31)],
            "long": MICROS,
            "float": [0.5, -3.0],
            "double": [3.0, -0.0, 0.1, 1e21, 1.5e-9, 123456789012345.67],
            "string": NAMES,
        }
        return choice(values_by_type[node["type"]])

    def message(self, subject, **fields):
        """Generate a framed message for a subject, randomly injecting tombstones and corruption."""
        versions = [row for row in self.registry if row["subject"].startswith(subject)]
        schema_id = self.random.choice(versions)["schema_id"]
        record = self.value(self.schemas[schema_id])
        for name in record.keys() & fields.keys():
            if not isinstance(fields[name], dict):
                record[name] = fields[name]
            elif record[name]:
                record[name] |= fields[name]
        data = avro.frame_message(
            schema_id,
            avro.write(record, self.schemas[schema_id], self.random.choice([0, 2])),
        )
        edge_cases = [
            *(None, b"", None, b""),
            data[: self.random.randrange(1, len(data))],
            b"\xff" + data[1:],
            b"\0\xff\xff\xff\xff" + data[5:],
            data.replace("é".encode(), b"\xc3\x28"),
            data + b"trailing",
        ]
        return self.random.choice(edge_cases) if self.random.random() < 0.35 else data

    def positions(self, topic, count, random_seconds):
        offsets = {0: 0, 1: 2**33, 5: 60}
        for _ in range(count):
            partition = self.random.choice(list(offsets))
            offsets[partition] += self.random.choice([1, 1, 1, 1, 2, 70])
            position = {
                "kafka_partition": partition,
                "kafka_offset": offsets[partition],
            }
            yield {
                "topic": topic,
                **position,
                "kafka_timestamp": at(random_seconds()),
                "timestamp_type": 0,
            }

    def customer_topic(self):
        def random_seconds():
            return self.random.randrange(8) * 300 + self.random.choice(
                [0, 0, 1, 4.999, 5]
            )

        for position in self.positions("cdc.public.customers", 600, random_seconds):
            key = self.key(5)
            ts_ms = self.maybe(self.random.choice([*range(-2, 30), 2**62]))
            envelope = {
                "op": self.operation(),
                "ts_ms": ts_ms,
                "source": {"lsn": self.maybe(self.random.randrange(90))},
            }
            subject = (
                "heartbeat"
                if self.random.random() < 0.03 and ts_ms is not None
                else "cdc.public.customers-value"
            )
            yield {
                **position,
                "msg_key": self.message("cdc.public.customers-key", id=key),
                "msg_value": self.message(
                    subject, before={"id": self.key(5)}, after={"id": key}, **envelope
                ),
            }

    def app_topics(self):
        for topic, subject in APP_SUBJECTS.items():
            for position in self.positions(
                topic, 150, lambda: self.random.randrange(-2, 62) * SECONDS_PER_DAY
            ):
                micros = (
                    at(self.random.randrange(54, 74) * SECONDS_PER_DAY / 2) - EPOCH
                ) // timedelta(microseconds=1)
                fields = {
                    "customer_id": self.maybe(self.key()),
                    "occurred_at": self.maybe(micros, 0.05) or 2**62,
                }
                key = self.maybe(self.random.choice(NAMES).encode())
                yield {
                    **position,
                    "msg_key": key,
                    "msg_value": self.message(subject, **fields),
                }

    def schema_registry(self):
        return self.registry

    def checkpoint_offsets(self):
        for batch in range(40):
            for partition, base_offset in ((0, 0), (1, 2**33), (9, 0)):
                start = base_offset + batch * 50 + self.random.randrange(-20, 20)
                yield {
                    "batch_id": batch * 3,
                    "topic": "cdc.public.customers",
                    "kafka_partition": partition,
                    "start_offset": start,
                    "end_offset": start + self.random.choice([-5, 0, 1, 50, 64, 200]),
                    "batch_time": at((96 + batch / 2) * SECONDS_PER_DAY),
                    "is_committed": partition != 1 and batch < 30,
                }

    def change_envelopes(self):
        tables = [("public", "customers")] * 4
        tables += [
            ("public", "Customers"),
            ("a.b", ""),
            ("a", "b."),
            (None, "customers"),
        ]
        for seq in self.random.sample(range(-50, 2000), 400):
            (schema, table), commit_ts_ms = (
                self.random.choice(tables),
                self.random.randrange(-4, 8) * 1_800_000,
            )
            source = {
                "version": "1",
                "connector": "sql",
                "name": "cdc",
                "db": "shop",
                "schema": schema,
                "table": table,
            }
            row = {
                "seq": seq,
                "tx_id": self.maybe(seq // 3),
                "before": self.image(0.04),
                "after": self.image(0.04),
                "op": self.operation(),
                "ts_ms": self.maybe(commit_ts_ms + self.random.randrange(-3, 20)),
                "source": {**source, "ts_ms": self.maybe(commit_ts_ms, 0.05)},
            }
            yield from [row] * self.random.choice([1, 1, 1, 3])

    def customer_changes(self):
        for index, seq in enumerate(self.random.sample(range(-50, 2000), 400)):
            row = {
                "seq": seq,
                "id": self.maybe(self.key()),
                **(self.contact() | self.row_times() if index % 2 else {}),
                "operation": (
                    self.maybe(self.operation())
                    if seq < 1500
                    else self.random.choice(OPERATIONS)
                ),
                "cdc_timestamp": self.maybe(at(self.random.randrange(-40, 100) * 2.5)),
                "kafka_timestamp": at(self.random.randrange(60)),
                "batch_id": self.random.choice([seq // 600] * 6 + [-1, 0, 3]),
            }
            yield from [row] * (60 if index == 0 else self.random.choice([1, 1, 1, 2]))

    def customer_history(self):
        versions = self.random.sample(
            [(seq, commit) for seq in range(250) for commit in range(0, 14, 2)], 300
        )
        previous_by_key = {}
        for seq, commit in sorted(versions):
            key = self.key(60)
            start = self.random.randrange(56, 70)
            contact = self.contact(0.2)
            if key in previous_by_key and self.random.random() < 0.6:
                start, contact = previous_by_key[key]
            end = start + self.random.choice([-2, -1, 0, 1, 1, 2])
            previous_by_key[key] = end, contact
            valid_to = self.maybe(at(end * SECONDS_PER_DAY / 2), 0.2)
            yield {
                "seq": seq,
                "id": key,
                **contact,
                **self.row_times(),
                "valid_from": at(start * SECONDS_PER_DAY / 2),
                "valid_to": valid_to,
                "is_current": (valid_to is None) != (self.random.random() < 0.1),
                **dict.fromkeys(
                    ["cdc_timestamp", "kafka_timestamp", "processed_at"],
                    at(self.random.randrange(5)),
                ),
                "opened_commit": commit,
                "closed_commit": self.maybe(commit + self.random.randrange(-1, 4), 0.3),
            }

    def source_customers(self, history):
        current = {
            row["id"]: row
            for row in history
            if row["is_current"] and None not in (row["name"], row["email"])
        }
        for key in range(-4, 50):
            is_unchanged = key in current and self.random.random() < 0.7
            yield (
                current[key]
                if is_unchanged
                else {"id": key, **self.contact(0), **self.row_times()}
            )


def write_edge_case_tables(template_dir, output_dir, seed=1):
    """Write the tables to ``output_dir`` using the schema registry and table schemas from ``template_dir``."""
    generator = EdgeCaseTables(
        pq.read_table(f"{template_dir}/schema_registry.parquet").to_pylist(), seed
    )
    builders = [
        generator.customer_topic,
        generator.app_topics,
        generator.schema_registry,
        generator.checkpoint_offsets,
        generator.change_envelopes,
        generator.customer_changes,
        generator.customer_history,
    ]
    tables = {build.__name__: list(build()) for build in builders}
    tables["source_customers"] = list(
        generator.source_customers(tables["customer_history"])
    )
    for name, rows in tables.items():
        shuffled = generator.random.sample(rows, len(rows))
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), f"{output_dir}/{name}.parquet"
        )
