"""SparkSession setup and context managers for temporary configuration and DataFrame caching."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has min/max statistics, so filters on validity timestamps can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Only individual batches are cached, and only briefly, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Large enough to cache all generated code for a micro-batch, so the next batch avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording call sites costs milliseconds per column operation, and every micro-batch builds a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("rowtrail").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value(*module_names: str) -> None:
    """Serialize these modules with the tasks that use them, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
