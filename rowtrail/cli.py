"""Command-line interface. Run ``python -m rowtrail <command> --help`` for each command's usage."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.jobs.export import export_topic, export_version
from rowtrail.jobs.publish import publish
from rowtrail.jobs.quarantine import QuarantiningDecoder
from rowtrail.jobs.rebuild import rebuild_history
from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.decoding import ERROR_MODES, TEXT_FIELDS
from rowtrail.operators.envelopes import RowShape, capture_changes
from rowtrail.plans.catalog import discover_queries
from rowtrail.session import build_session
from rowtrail.sources.capped import CappedTopic, read_rate_limited_topic
from rowtrail.sources.files import StoragePath
from rowtrail.sources.lease import WriterActive, get_active_lease, stop_writer
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import ARRIVAL_ORDER, FolderTopic, KafkaTopic, Topic
from rowtrail.streaming.appends import DecodeJob, print_line
from rowtrail.streaming.history import TopicHistoryJob, reprocess_quarantine
from rowtrail.streaming.job import DEFAULT_TRIGGER
from rowtrail.streaming.report import summarize_job_health
from rowtrail.tables.history import HistoryTable
from rowtrail.tables.versioned import Table, WrongTable

OPTIONS = {
    "--topic": {"required": True, "help": "name of the topic"},
    "--servers": {"help": "Kafka bootstrap servers to read the topic from"},
    "--topic-folder": {
        "help": "Parquet folder that holds the topic, instead of --servers"
    },
    "--registry": {"required": True, "help": "Parquet table of the registered schemas"},
    "--subject": {"help": "subject of the topic's values (default: <topic>-value)"},
    "--table": {"required": True, "help": "location of the table"},
    "--checkpoint": {"required": True, "help": "location of the job's checkpoints"},
    "--quarantine": {
        "help": "location at which undecodable messages are kept (default: <table>/quarantine)"
    },
    "--keys": {
        "nargs": "+",
        "default": ["id"],
        "help": "key fields of a row (default: id)",
    },
    "--time-fields": {
        "nargs": "+",
        "default": [],
        "help": "fields that hold epoch microseconds",
    },
    "--fields": {
        "nargs": "+",
        "help": "fields to keep (default: all that any schema version has)",
    },
    "--phased": {
        "action": "store_true",
        "help": "apply each 5-second slot as truncate, update, delete, insert",
    },
    "--trigger": {
        "default": DEFAULT_TRIGGER,
        "help": "time between micro-batches (default: %(default)s)",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when the available input has been processed",
    },
    "--max-per-batch": {
        "type": int,
        "help": "most messages to take in one micro-batch",
    },
    "--output-type": {
        "default": TEXT_FIELDS,
        "help": "DDL of the decoded record (default: a map of text)",
    },
    "--errors": {
        "choices": ERROR_MODES,
        "default": "null",
        "help": "what a bad message does (default: null)",
    },
    "--preview": {
        "action": "store_true",
        "help": "print every decoded row from the task that holds it",
    },
    "--output": {"required": True, "help": "Parquet folder to write"},
    "--envelopes": {
        "required": True,
        "help": "Parquet table of change envelopes, ordered by a column seq",
    },
    "--include": {
        "nargs": "+",
        "required": True,
        "metavar": "SCHEMA.TABLE",
        "help": "source tables to publish",
    },
    "--skip": {
        "nargs": "+",
        "default": [],
        "metavar": "OP",
        "help": "operation codes to leave out",
    },
    "--prefix": {
        "default": "cdc",
        "help": "first part of each topic's name (default: cdc)",
    },
    "--partitions": {
        "type": int,
        "default": 12,
        "help": "partitions of each topic (default: 12)",
    },
    "--versions": {
        "required": True,
        "help": "table with valid_from, valid_to and is_current",
    },
    "--dump": {"required": True, "help": "table with every row of the source"},
    "--format": {
        "default": "parquet",
        "help": "Spark data source of that table (default: parquet)",
    },
    "--taken-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time of the dump, in UTC by default",
    },
    "--version": {
        "type": int,
        "help": "commit to read the table as of (default: the latest)",
    },
    "--view": {
        "default": "history",
        "help": "name of the table in the statement (default: history)",
    },
    "--rows": {"type": int, "default": 20, "help": "rows to print (default: 20)"},
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "folder": {"help": "folder that holds the Parquet tables"},
}
SOURCE_OPTIONS = ("--topic", "--servers", "--topic-folder", "--registry")
CDC_OPTIONS = ("--envelopes", "--include", "--skip", "--prefix")
SCHEMA_OPTIONS = ("--subject", "--keys", "--time-fields", "--fields")
STREAM_OPTIONS = (
    "--table",
    "--checkpoint",
    "--quarantine",
    "--trigger",
    "--once",
    "--max-per-batch",
)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a CDC topic into an SCD Type 2 history table."""
    _build_history_job(spark, args).start(_resolve_trigger(args)).wait()


def restart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stop a history job, discard its checkpoint and replay the topic from the beginning."""
    stop(spark, args)
    _build_history_job(spark, args).restart(_resolve_trigger(args)).wait()


def stop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Signal the job writing to a table to stop, and wait for it to exit."""
    print(
        "stopped"
        if stop_writer(StoragePath(spark, args.table))
        else "no job is running"
    )


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show whether a job is writing to a table, along with decoding metrics across all batches."""
    table = Table(spark, args.table)
    print("running" if get_active_lease(table.root) else "no job is running")
    summarize_job_health(table).show()


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess a stopped history job's quarantine and merge recovered messages into the history in order."""
    subject = _resolve_subject(args)
    row_spec = _build_row_shape(args)
    recovered_count = reprocess_quarantine(
        spark,
        args.registry,
        subject,
        row_spec,
        args.table,
        _resolve_quarantine_path(args),
        args.phased,
    )
    print(f"recovered {recovered_count} messages")


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a history table by replaying the entire topic in source log order."""
    registry = SchemaRegistry.read(spark, args.registry)
    rebuild_history(
        _build_topic(args).read(spark),
        registry,
        _resolve_subject(args),
        _build_row_shape(args),
        args.table,
        _resolve_quarantine_path(args),
    )


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap a history table from another job's SCD Type 2 rows so the other commands can maintain it."""
    _build_history_table(spark, args).adopt(
        spark.read.format(args.format).load(args.versions)
    )


def merge_dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile a history table with a full dump of its source."""
    taken_at = args.taken_at.replace(tzinfo=args.taken_at.tzinfo or UTC)
    _build_history_table(spark, args).merge_dump(
        spark.read.format(args.format).load(args.dump), taken_at
    )


def decode_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream any topic into a table of decoded records."""
    job = DecodeJob(
        _read_messages(spark, args),
        args.registry,
        args.table,
        args.checkpoint,
        output=args.output_type,
        errors=args.errors,
        quarantine=_resolve_quarantine_path(args),
        preview=print_line if args.preview else None,
    )
    job.start(_resolve_trigger(args)).wait()


def decode_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode an entire topic into a table, quarantining messages that fail."""
    _build_decoder(spark, args).ingest(
        _build_topic(args).read(spark), SchemaRegistry.read(spark, args.registry)
    )


def reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode the quarantine of decode-batch again, and move what now succeeds to its table."""
    print(
        f"recovered {_build_decoder(spark, args).reprocess(SchemaRegistry.read(spark, args.registry))} messages"
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a topic to Parquet with string columns, overwriting any previous export."""
    export_topic(
        _build_topic(args).read(spark),
        SchemaRegistry.read(spark, args.registry),
        _resolve_subject(args),
        args.output,
    )


def export_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one table version to plain Parquet, overwriting any previous export."""
    export_version(spark, args.table, args.output, args.version)


def publish_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode the change envelopes of the listed tables and append them to a topic folder."""
    registry = SchemaRegistry.read(spark, args.registry)
    envelopes = spark.read.parquet(args.envelopes)
    for table_name in args.include:
        changes = capture_changes(
            envelopes, [tuple(table_name.split(".", 1))], args.prefix, args.skip
        )
        topic = FolderTopic(args.output, f"{args.prefix}.{table_name}")
        rejected = publish(
            changes, registry, topic, args.keys, "seq", partitions=args.partitions
        )
        rejected.groupBy("misfit").agg(
            F.count("*").alias("rejected"), F.min("seq").alias("first_seq")
        ).show()


def commits(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's latest commits with their timestamp, operation and metrics."""
    Table(spark, args.table).commits().orderBy(F.desc("version")).show(
        args.rows, truncate=False
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the latest version of a table, or time travel to an earlier one."""
    Table(spark, args.table).read(args.version).createOrReplaceTempView(args.view)
    spark.sql(args.statement).show(args.rows, truncate=False)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    discover_queries()[args.name](spark, args.folder).show(args.rows, truncate=False)


COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]] = {
    stream: (*SOURCE_OPTIONS, *SCHEMA_OPTIONS, *STREAM_OPTIONS, "--phased"),
    restart: (*SOURCE_OPTIONS, *SCHEMA_OPTIONS, *STREAM_OPTIONS, "--phased"),
    stop: ("--table",),
    status: ("--table",),
    recover: (
        "--topic",
        "--registry",
        *SCHEMA_OPTIONS,
        "--table",
        "--quarantine",
        "--phased",
    ),
    rebuild: (*SOURCE_OPTIONS, *SCHEMA_OPTIONS, "--table", "--quarantine"),
    adopt: ("--versions", "--format", "--table", "--keys"),
    merge_dump: ("--dump", "--format", "--taken-at", "--table", "--keys"),
    decode_stream: (
        *SOURCE_OPTIONS,
        *STREAM_OPTIONS,
        "--output-type",
        "--errors",
        "--preview",
    ),
    decode_batch: (*SOURCE_OPTIONS, "--table", "--quarantine", "--output-type"),
    reprocess: ("--registry", "--table", "--quarantine", "--output-type"),
    export: (*SOURCE_OPTIONS, "--subject", "--output"),
    export_table: ("--table", "--version", "--output"),
    publish_changes: (*CDC_OPTIONS, "--registry", "--keys", "--partitions", "--output"),
    commits: ("--table", "--rows"),
    sql: ("statement", "--table", "--version", "--view", "--rows"),
    run: ("name", "folder", "--rows"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="rowtrail", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_query_list() if command is run else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    if "servers" in args and bool(args.servers) == bool(args.topic_folder):
        parser.error("give either --servers or --topic-folder")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtrail").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (WriterActive, WrongTable, FileExistsError, FileNotFoundError) as exc:
        parser.exit(1, f"rowtrail: {exc}\n")


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )


def _build_topic(args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(args.servers, args.topic)
        if args.servers
        else FolderTopic(args.topic_folder, args.topic)
    )


def _read_messages(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | CappedTopic:
    return (
        read_rate_limited_topic(spark, _build_topic(args), args.max_per_batch)
        if args.max_per_batch
        else _build_topic(args).stream(spark)
    )


def _resolve_subject(args: argparse.Namespace) -> str:
    return args.subject or f"{args.topic}-value"


def _build_row_shape(args: argparse.Namespace) -> RowShape:
    fields = args.fields and tuple(dict.fromkeys([*args.keys, *args.fields]))
    return RowShape(tuple(args.keys), tuple(args.time_fields), fields)


def _resolve_quarantine_path(args: argparse.Namespace) -> str:
    return args.quarantine or f"{args.table}/quarantine"


def _resolve_trigger(args: argparse.Namespace) -> str | None:
    return None if args.once else args.trigger


def _build_decoder(
    spark: SparkSession, args: argparse.Namespace
) -> QuarantiningDecoder:
    return QuarantiningDecoder(
        spark, args.output_type, args.table, _resolve_quarantine_path(args)
    )


def _build_history_table(spark: SparkSession, args: argparse.Namespace) -> HistoryTable:
    return HistoryTable(
        spark, args.table, ChangeLayout(tuple(args.keys), ARRIVAL_ORDER)
    )


def _build_history_job(
    spark: SparkSession, args: argparse.Namespace
) -> TopicHistoryJob:
    return TopicHistoryJob(
        _read_messages(spark, args),
        args.registry,
        _resolve_subject(args),
        _build_row_shape(args),
        args.table,
        args.checkpoint,
        quarantine=_resolve_quarantine_path(args),
        phased=args.phased,
    )
