"""Measures end-to-end latency for new changes to become readable in a preloaded history table while its job runs."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtrail.functions.search import SortedRows
from rowtrail.sources.replay import Replay
from rowtrail.sources.topics import ARRIVAL_ORDER, FolderTopic
from rowtrail.streaming.history import HistoryJob
from rowtrail.streaming.job import DEFAULT_TRIGGER, POLL_SECONDS
from rowtrail.tables.versioned import Table

LATENCY_SCHEMA = (
    "delivery int, messages bigint, versions_read bigint, published_at timestamp, readable_at timestamp, "
    "delay_seconds double"
)


def hold_out_latest_messages(
    spark: SparkSession, topic: FolderTopic, num_deliveries: int, delivery_size: int
) -> tuple[DataFrame, Replay]:
    """Return a topic stream with its latest messages held out, and a replay that adds them ``delivery_size`` at a time."""
    messages = topic.read(spark)
    holdout_count = num_deliveries * delivery_size
    latest = (
        messages.select(*ARRIVAL_ORDER)
        .orderBy(*map(F.desc, ARRIVAL_ORDER))
        .limit(holdout_count)
    )
    positions = SortedRows.fetch(latest, holdout_count)
    is_held_out = F.coalesce(F.struct(*ARRIVAL_ORDER) >= positions.at(0), F.lit(False))
    replay = Replay(
        positions.with_rank(messages.filter(is_held_out), "_rank"),
        F.expr(f"(_rank - 1) DIV {delivery_size}"),
    )
    return (
        topic.stream(spark).filter(~is_held_out).union(replay.stream().drop("_rank")),
        replay,
    )


def measure_delay(
    job: HistoryJob, replay: Replay, trigger: str = DEFAULT_TRIGGER
) -> DataFrame:
    """Process the job's backlog untimed, then time each delivery until a separate reader has read its row versions.

    Each delivery is published as soon as the previous one is read, so its latency includes the wait for a trigger.
    """
    job.catch_up()
    reader = Table(job.spark, str(job.output))
    timings = []
    with job.start(trigger):
        while replay.pending:
            previous_version = reader.latest().commit.version
            published_at, start_time, delivery_id = (
                datetime.now(UTC),
                time.monotonic(),
                replay.deliver(),
            )
            while (snapshot := reader.latest()).commit.version == previous_version:
                if job.query.awaitTermination(POLL_SECONDS):
                    raise RuntimeError(
                        f"the job on {job.output} ended before delivery {delivery_id} was readable"
                    )
            versions_read = snapshot.written_since(previous_version).count()
            latency = time.monotonic() - start_time
            message_count = snapshot.commit.metrics["messages"]
            timings.append(
                (
                    delivery_id,
                    message_count,
                    versions_read,
                    published_at,
                    datetime.now(UTC),
                    latency,
                )
            )
    return job.spark.createDataFrame(timings, LATENCY_SCHEMA)
