"""Row-by-row reference implementations of built-in queries with no SQL statement. Method names match query names."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support import avro
from tests.support.compare import EPOCH
from tests.support.history_model import HistoryModel, usable

ARRIVAL_SORT_KEY = itemgetter("kafka_timestamp", "kafka_partition", "kafka_offset")
ROW_IMAGE_FIELDS = ("id", "name", "email", "created_at", "updated_at")
SOURCE_FIELDS = ("version", "connector", "name", "ts_ms", "db", "schema", "table")


def epoch_to_datetime(epoch_time, micros_per_unit=1):
    try:
        return (
            None
            if epoch_time is None
            else EPOCH + timedelta(microseconds=epoch_time * micros_per_unit)
        )
    except OverflowError:
        return None


def select_fields(record, names):
    return None if record is None else {name: record.get(name) for name in names}


def get_changed_id(envelope):
    after_id, before_id = (
        (envelope.get(image) or {}).get("id") for image in ("after", "before")
    )
    return before_id if after_id is None else after_id


def key_text(message):
    return (
        None
        if message["msg_key"] is None
        else message["msg_key"].decode(errors="replace")
    )


def is_failure(message):
    return message["status"] not in ("ok", "tombstone")


def flatten_message(message):
    record = message["record"]
    after = record.get("after") or {}
    return {
        **message,
        **after,
        "id": get_changed_id(record),
        "created_at": epoch_to_datetime(after.get("created_at")),
        "updated_at": epoch_to_datetime(after.get("updated_at")),
        "operation": record.get("op"),
        "cdc_timestamp": epoch_to_datetime(record.get("ts_ms"), 1000),
        "lsn": (record.get("source") or {}).get("lsn"),
    }


@cache
def expected_for(folder):
    return Expected(folder)


class Expected:
    def __init__(self, folder):
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )
        self.registry = {row["schema_id"]: row for row in self.table("schema_registry")}
        self.schemas = {
            key: avro.resolve_schema(json.loads(row["schema_json"]))
            for key, row in self.registry.items()
        }
        self.messages = [self.decoded(row) for row in self.table("customer_topic")]
        self.app_messages = [self.decoded(row) for row in self.table("app_topics")]
        self.changes = [flatten_message(message) for message in self.messages]

    def decoded(self, message):
        status, schema_id, record = avro.decode_message(
            message["msg_value"], self.schemas
        )
        return {
            **message,
            "status": status,
            "schema_id": schema_id,
            "record": record or {},
        }

    def topic(self, name, status=None):
        return [
            m
            for m in self.app_messages
            if m["topic"] == name and status in (None, m["status"])
        ]

    def encoded(self, value, subject, version):
        (key,) = [
            key
            for key, row in self.registry.items()
            if (row["subject"], row["version"]) == (subject, version)
        ]
        return avro.frame_message(key, avro.write(value, self.schemas[key])).hex()

    def stream_topic_to_history(self):
        return HistoryModel().apply_in_order(self.changes, ARRIVAL_SORT_KEY)

    history_evolving_columns = stream_topic_to_history

    def stream_topic_to_history_phased(self):
        interval = timedelta(seconds=5)
        return HistoryModel().apply_in_phases(
            self.changes,
            lambda c: (c["kafka_timestamp"] - EPOCH) // interval,
            ARRIVAL_SORT_KEY,
        )

    def rebuild_history_from_topic(self):
        latest_first = sorted(
            filter(usable, self.changes), key=ARRIVAL_SORT_KEY, reverse=True
        )
        deduplicated = {
            (c["lsn"], c["id"]): c for c in latest_first if c["lsn"] is not None
        }
        return HistoryModel().apply_in_order(
            deduplicated.values(), lambda c: (c["lsn"], ARRIVAL_SORT_KEY(c))
        )

    def history_bootstrap(self):
        changes = self.table("customer_changes")
        first_batch_id = min((change["batch_id"] for change in changes), default=None)
        return HistoryModel().apply_in_order(
            [c for c in changes if c["batch_id"] == first_batch_id], itemgetter("seq")
        )

    def time_travel_after_merges(self):
        changes = self.table("customer_changes")
        history = HistoryModel()
        prev_total = 0
        prev_closed = 0
        for version, batch_id in enumerate(
            sorted({change["batch_id"] for change in changes})
        ):
            rows = history.apply_in_order(
                [c for c in changes if c["batch_id"] == batch_id], itemgetter("seq")
            )
            num_closed = sum(not row["is_current"] for row in rows)
            yield batch_id, version, len(rows), len(rows) - num_closed, len(
                rows
            ) - prev_total, num_closed - prev_closed
            prev_total, prev_closed = len(rows), num_closed

    def export_history_version(self):
        changes = self.table("customer_changes")
        batch_ids = sorted({change["batch_id"] for change in changes})
        for version in {0, len(batch_ids) - 1} if batch_ids else ():
            committed = [
                change for change in changes if change["batch_id"] <= batch_ids[version]
            ]
            for row in HistoryModel().apply_in_order(
                committed, itemgetter("batch_id", "seq")
            ):
                yield {**row, "table_version": version}

    def stage_versions(self):
        changes = [
            c
            for c in self.table("customer_changes")
            if c["operation"] in ("c", "r", "u", "d")
        ]
        changes.sort(
            key=lambda c: (
                c["cdc_timestamp"] is not None,
                c["cdc_timestamp"] or EPOCH,
                c["seq"],
            )
        )
        latest_changes = {(c["batch_id"], c["id"], c["operation"]): c for c in changes}
        return [
            {**c, "valid_from": c["cdc_timestamp"], "is_current": True}
            for c in latest_changes.values()
        ]

    def stream_append_changes(self):
        return [
            {**c, "id": (c["record"].get("after") or {}).get("id")}
            for c in self.changes
        ]

    def stream_narrow_changes(self):
        return [
            {**change, "event_time": change["cdc_timestamp"]} for change in self.changes
        ]

    def stream_rate_limited_ingest(self):
        return self.changes

    def stream_catch_up_from_offsets(self):
        committed = [
            row for row in self.table("checkpoint_offsets") if row["is_committed"]
        ]
        offsets = dict(
            sorted((row["kafka_partition"], row["end_offset"]) for row in committed)
        )
        return [
            c
            for c in self.changes
            if c["kafka_offset"] >= offsets.get(c["kafka_partition"], c["kafka_offset"])
        ]

    def stream_delete_tombstone_match(self):
        tombstones = [
            m
            for m in self.messages
            if m["status"] == "tombstone" and m["msg_key"] is not None
        ]
        for delete in (change for change in self.changes if change["operation"] == "d"):
            matching_offsets = [
                m["kafka_offset"]
                for m in tombstones
                if (m["msg_key"], m["kafka_partition"])
                == (delete["msg_key"], delete["kafka_partition"])
                and m["kafka_offset"] > delete["kafka_offset"]
                and timedelta(0)
                <= m["kafka_timestamp"] - delete["kafka_timestamp"]
                <= timedelta(minutes=10)
            ]
            before_id = (delete["record"].get("before") or {}).get("id")
            yield {
                **delete,
                "id": before_id,
                "tombstone_offset": min(matching_offsets, default=None),
            }

    def stream_typed_users(self):
        return [message | message["record"] for message in self.topic("users-topic")]

    def stream_console_preview(self):
        return [
            {**message, "key_text": key_text(message)}
            for message in self.topic("users-topic")
        ]

    def stream_flexible_decode(self):
        for message in self.topic("my-topic"):
            for name, value in message["record"].items() or [(None, None)]:
                yield {
                    **message,
                    "key_text": key_text(message),
                    "field_name": name,
                    "field_value": avro.as_text(value),
                }

    def stream_drop_undecoded(self):
        for message in self.topic("my-topic", "ok"):
            fields = sorted(message["record"].items())
            yield {
                **message,
                "entries": [
                    {"name": name, "value": avro.as_text(value)}
                    for name, value in fields
                ],
            }

    def stream_enrich_visits(self):
        oldest_first = sorted(
            self.table("customer_history"), key=itemgetter("seq", "opened_commit")
        )
        current_by_id = {
            row["id"]: select_fields(row, ("name", "email"))
            for row in oldest_first
            if row["is_current"]
        }
        for message in self.topic("analytics-events", "ok"):
            match = current_by_id.get(message["record"].get("customer_id"), {})
            yield {**message, **message["record"], **match, "is_known": bool(match)}

    def batch_inferred_events(self):
        for message in self.topic("events-topic"):
            detail = avro.as_text(message["record"].get("detail"))
            yield {
                **message,
                **message["record"],
                "event_key": key_text(message),
                "detail": detail,
            }

    def decode_errors_skip(self):
        return [
            message | message["record"] for message in self.topic("events-topic", "ok")
        ]

    def events_point_in_time_join(self):
        versions_by_id = defaultdict(list)
        for row in sorted(
            self.table("customer_history"),
            key=itemgetter("valid_from", "seq", "opened_commit"),
        ):
            versions_by_id[row["id"]].append(row)
        for event in self.decode_errors_skip():
            event_time = epoch_to_datetime(event.get("occurred_at"))
            match = {}
            for row in versions_by_id[event.get("customer_id")] if event_time else []:
                if row["valid_from"] <= event_time and (
                    row["valid_to"] is None or row["valid_to"] > event_time
                ):
                    match = row
            yield {
                **event,
                "occurred_at": event_time,
                "version_seq": match.get("seq"),
                **select_fields(match, ("name", "email")),
            }

    def export_analytics_events(self):
        for message in self.topic("analytics-events"):
            yield message | {
                name: avro.as_text(value) for name, value in message["record"].items()
            }

    def decode_nested_types(self):
        for message in self.topic("my-topic", "ok"):
            if self.registry[message["schema_id"]]["subject"] == "my-topic-Invoice":
                invoice = message["record"]
                towns = {
                    "bill_town": invoice["bill_to"]["town"],
                    "ship_town": (invoice["ship_to"] or {}).get("town"),
                }
                header = {
                    **message,
                    **invoice,
                    **towns,
                    "digest_hex": invoice["digest"].hex(),
                }
                for line_no, line in list(enumerate(invoice["lines"], 1)) or [(0, {})]:
                    yield {**header, **line, "line_no": line_no}

    def decode_errors_raise(self):
        for name in {message["topic"] for message in self.app_messages}:
            status_counts = Counter(message["status"] for message in self.topic(name))
            num_valid = status_counts["ok"] + status_counts["tombstone"]
            clean = {
                "failed": False,
                "records": num_valid,
                "null_records": status_counts["tombstone"],
            }
            yield {"topic": name, "run": "clean", **clean}
            yield {
                "topic": name,
                "run": "all",
                **({"failed": True} if num_valid < status_counts.total() else clean),
            }

    def field_drift_profile(self):
        for topic in {message["topic"] for message in self.app_messages}:
            messages = self.topic(topic, "ok")
            for name in {name for message in messages for name in message["record"]}:
                present = [message for message in messages if name in message["record"]]
                timestamps = [message["kafka_timestamp"] for message in present]
                nulls = sum(m["record"][name] is None for m in present)
                schema_ids = {m["schema_id"] for m in present}
                num_absent = len(messages) - len(present)
                yield topic, name, len(present), num_absent, nulls, len(
                    schema_ids
                ), min(timestamps), max(timestamps)

    def decode_envelope(self):
        for message in self.messages:
            record = message["record"]
            images = {
                image: select_fields(record.get(image), ROW_IMAGE_FIELDS)
                for image in ("before", "after")
            }
            yield {
                **message,
                **record,
                **images,
                "source": select_fields(record.get("source"), SOURCE_FIELDS),
            }

    def decode_evolving_rows(self):
        with_after = [
            change for change in self.changes if change["record"].get("after")
        ]
        return [
            {**change, "schema_version": self.registry[change["schema_id"]]["version"]}
            for change in with_after
        ]

    def decode_error_quarantine(self):
        failed = filter(is_failure, self.messages)
        return [
            {
                **m,
                "value_bytes": len(m["msg_value"]),
                "first_bytes_hex": m["msg_value"][:20].hex(),
            }
            for m in failed
        ]

    def quarantine_reprocess(self):
        for change in self.changes:
            if is_failure(change):
                yield {**change, "outcome": "quarantined"}
            elif change["status"] == "ok":
                is_first_version = self.registry[change["schema_id"]]["version"] == 1
                yield {
                    **change,
                    "outcome": "first_pass" if is_first_version else "recovered",
                }

    def decode_message_keys(self):
        for change in self.changes:
            key_id = (
                avro.decode_message(change["msg_key"], self.schemas)[2] or {}
            ).get("id")
            conditions = {
                "no_key": not change["msg_key"],
                "bad_key": key_id is None,
                "key_only": change["id"] is None,
                "mismatch": key_id != change["id"],
                "match": True,
            }
            verdict = next(name for name, applies in conditions.items() if applies)
            yield {
                **change,
                "key_id": key_id,
                "value_id": change["id"],
                "verdict": verdict,
            }

    def decode_topic_to_json(self):
        for message in self.messages:
            row = dict(message)
            for part in ("key", "value"):
                status, row[f"{part}_schema_id"], record = avro.decode_message(
                    message[f"msg_{part}"], self.schemas
                )
                row[f"{part}_status"] = "absent" if status == "tombstone" else status
                row[f"{part}_json"] = avro.as_json(record) if status == "ok" else None
            yield row

    def decode_batch_stats(self):
        by_partition = defaultdict(list)
        error_flags = defaultdict(list)
        for message in self.messages:
            by_partition[message["kafka_partition"]].append(
                (message["kafka_offset"], is_failure(message))
            )
        for row in self.table("checkpoint_offsets"):
            start, end = row["start_offset"], row["end_offset"]
            error_flags[row["batch_id"]] += [
                failed
                for offset, failed in by_partition[row["kafka_partition"]]
                if start <= offset < end
            ]
        return sorted(
            (batch, len(flags), len(flags) - sum(flags), sum(flags))
            for batch, flags in error_flags.items()
        )

    def decode_success_rate(self):
        recent_batches = [batch for batch in self.decode_batch_stats() if batch[1]][
            -20:
        ]
        total, successes, errors = (
            sum(batch[column] for batch in recent_batches) for column in (1, 2, 3)
        )
        success_pct = (
            (Decimal(100 * successes) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if total
            else None
        )
        return [(len(recent_batches), total, successes, errors, success_pct)]

    def encode_framed_rows(self):
        for row in self.table("source_customers"):
            micros = row["created_at"] and (row["created_at"] - EPOCH) // timedelta(
                microseconds=1
            )
            yield row["id"], self.encoded(
                {**row, "created_at": micros}, "users-topic-value", 2
            )

    def publish_changes_to_topic(self):
        topic = "cdc.public.customers"
        for seq, row in {
            row["seq"]: row for row in self.table("change_envelopes")
        }.items():
            if (row["source"]["schema"], row["source"]["table"]) != (
                "public",
                "customers",
            ):
                continue
            try:
                source = {**row["source"], "lsn": seq, "txId": row["tx_id"]}
                value = self.encoded({**row, "source": source}, f"{topic}-value", 1)
            except ValueError:
                continue
            key = (
                None
                if get_changed_id(row) is None
                else self.encoded({"id": get_changed_id(row)}, f"{topic}-key", 1)
            )
            yield seq, False, topic, key, value
            if row["op"] == "d" and key:
                yield seq, True, topic, key, None
