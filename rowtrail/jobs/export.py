"""Exports a topic or a table version as a plain Parquet directory, for tools that do not use this library.

An export is staged next to the target directory and moved into place only when complete, so a failed write leaves the
previous export intact. The replaced export is kept as ``<output_dir>.replaced-<token>``. A non-empty directory that
is not a previous export is rejected.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from rowtrail.operators.decoding import decode, text_columns
from rowtrail.sources.files import StoragePath
from rowtrail.sources.registry import SchemaRegistry
from rowtrail.sources.topics import POSITION_COLUMNS
from rowtrail.tables.versioned import Table

log = logging.getLogger(__name__)

EXPORT_MARKER = "_EXPORT"


def export_topic(
    messages_df: DataFrame, registry: SchemaRegistry, subject: str, output_dir: str
) -> DataFrame:
    """Export and return one row per message, with its position and a string column per field of any schema version."""
    decoded_df = decode(messages_df, registry).select(
        *POSITION_COLUMNS, *text_columns(registry.combined_type(subject).names)
    )
    return _write_export(decoded_df, output_dir, subject)


def export_version(
    spark: SparkSession, table_path: str, output_dir: str, version: int | None = None
) -> DataFrame:
    """Export and return the table snapshot at ``version``, which defaults to the latest."""
    return _write_export(Table(spark, table_path).read(version), output_dir, table_path)


def _write_export(df: DataFrame, output_dir: str, source: str) -> DataFrame:
    spark, token = df.sparkSession, uuid.uuid4().hex
    target_path = StoragePath(spark, output_dir)
    if target_path.names() and not (target_path / EXPORT_MARKER).exists():
        raise FileExistsError(f"{output_dir} is neither empty nor an earlier export")
    staging_path = StoragePath(spark, f"{target_path}.draft-{token}")
    df.write.parquet(str(staging_path))
    (staging_path / EXPORT_MARKER).write_text(source)
    if target_path.exists():
        target_path.move_to(
            backup_path := StoragePath(spark, f"{target_path}.replaced-{token}")
        )
        log.info("the earlier export is kept at %s", backup_path)
    staging_path.move_to(target_path)
    return spark.read.schema(df.schema).parquet(output_dir)
