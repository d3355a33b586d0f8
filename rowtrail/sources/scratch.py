"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtrail.session import is_local, session_settings
from rowtrail.sources.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to the system temp folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    return str(
        StoragePath(spark, get_shared_folder(spark)).make_temporary_folder(
            f"rowtrail-{purpose}"
        )
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage to truncate its lineage and survive executor loss.

    The upstream shuffle files are never read again, so they are cleaned up immediately to free disk space.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, 'stage')}/rows"
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows matching a SQL condition (all rows by default)."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("matches"))
    )
    return materialized, observation.get["matches"]
