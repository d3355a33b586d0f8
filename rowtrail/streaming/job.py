"""Lifecycle shared by all streaming jobs: start, stop, single-writer leases and exactly-once commits."""

import logging
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtrail.session import cached, is_local, session_settings
from rowtrail.sources.capped import CappedTopic
from rowtrail.sources.files import StoragePath
from rowtrail.sources.lease import WriterLease
from rowtrail.tables.versioned import Snapshot, Table

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "5 seconds"
LEASE_RENEWAL_SECONDS = 5.0
POLL_SECONDS = 0.1
MIN_CLUSTER_STATE_STORES = 200


class Checkpoints:
    """Manages a job's checkpoints as numbered directories. Only the latest one is active."""

    def __init__(self, spark: SparkSession, location: str):
        self.root = StoragePath(spark, location)

    def current(self) -> str:
        """Return the name of the active checkpoint, which also identifies the stream its batch IDs belong to."""
        names = self._names()
        return names[-1] if names else self.discard()

    def discard(self) -> str:
        """Create an empty checkpoint and return its name. The previous one stays on disk but is never read again."""
        names = self._names()
        next_index = int(names[-1].split("-")[1]) + 1 if names else 0
        name = f"stream-{next_index:06d}-{uuid.uuid4().hex}"
        (self.root / name).make_folder()
        return name

    def _names(self) -> list[str]:
        return [name for name in self.root.names() if name.startswith("stream-")]


class StreamJob(ABC):
    """A checkpointed streaming query that holds the writer lease on its output while it runs."""

    def __init__(
        self, source: DataFrame | CappedTopic, output: StoragePath, checkpoint: str
    ):
        self.spark = source.sparkSession
        self.source = source
        self.output = output
        self.checkpoints = Checkpoints(self.spark, checkpoint)
        self.query: StreamingQuery | None = None
        self._keeper: threading.Thread | None = None
        self._ended = threading.Event()
        self._drained = threading.Event()
        self._ends_when_drained = False

    @abstractmethod
    def writer(self, stream: str, lease: WriterLease) -> DataStreamWriter:
        """Build the writer for a run of the named stream, without setting a trigger or checkpoint location."""

    def start(
        self, trigger: str | None = DEFAULT_TRIGGER, *, discard_checkpoint: bool = False
    ) -> Self:
        """Resume from the checkpoint at the ``trigger`` interval. If None, run only until the input is drained.

        Fails if another job holds the writer lease on the same output.
        """
        lease = WriterLease.acquire(self.output)
        self._drained.clear()
        # A rate-limited topic's clock stream is unbounded, so the job itself must detect when the topic is drained.
        self._ends_when_drained = not trigger and isinstance(self.source, CappedTopic)
        trigger = "0 seconds" if self._ends_when_drained else trigger
        try:
            stream = (
                self.checkpoints.discard()
                if discard_checkpoint
                else self.checkpoints.current()
            )
            writer = self.writer(stream, lease).option(
                "checkpointLocation", str(self.checkpoints.root / stream)
            )
            writer = (
                writer.trigger(processingTime=trigger)
                if trigger
                else writer.trigger(availableNow=True)
            )
            with session_settings(self.spark, _default_state_store_configs(self.spark)):
                self.query = writer.start()
        except BaseException:
            lease.release()
            raise
        self._ended.clear()
        self._keeper = threading.Thread(target=self._keep, args=(lease,), daemon=True)
        self._keeper.start()
        return self

    def wait(self) -> None:
        """Block until the job terminates. Propagates the exception if a batch fails."""
        try:
            while not self.query.awaitTermination(POLL_SECONDS):
                if self._ends_when_drained and self._drained.is_set():
                    break
        finally:
            self.stop()

    def wait_for_batch(self, after: int = -1) -> int:
        """Block until a non-empty batch with an ID greater than ``after`` completes, and return its ID."""
        while True:
            completed_ids = [
                progress.batchId
                for progress in self.query.recentProgress
                if progress.numInputRows
            ]
            if completed_ids and completed_ids[-1] > after:
                return completed_ids[-1]
            if self.query.awaitTermination(POLL_SECONDS):
                raise RuntimeError(
                    f"the job on {self.output} ended before its next batch"
                )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def stop(self) -> None:
        """Stop the job, if it is running, and release the lease. An interrupted batch is retried on the next start."""
        if self._keeper:
            self.query.stop()
            self._ended.set()
            self._keeper.join()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self.start(trigger=None).wait()

    def follow(self, deliveries: Iterable) -> None:
        """Process available input after each delivery, like a scheduled job that resumes from its checkpoint."""
        for _ in deliveries:
            self.catch_up()

    def _keep(self, lease: WriterLease) -> None:
        """Renew the lease while the query is active, and stop the query if a stop is requested."""
        while not self._ended.wait(LEASE_RENEWAL_SECONDS) and self.query.isActive:
            try:
                lease.renew()
                if lease.is_stop_requested():
                    log.info("stopping the job on %s as requested", self.output)
                    self.query.stop()
            except Py4JJavaError:
                log.exception(
                    "could not renew the lease on %s; trying again", self.output
                )
        lease.release()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. Its writes record the batch ID in the commit, so retries are idempotent."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def progress(self) -> dict:
        return {"stream": self.stream, "batch": self.number}

    def is_in(self, snapshot: Snapshot) -> bool:
        committed_progress = snapshot.commit.progress
        return (
            committed_progress.get("stream") == self.stream
            and committed_progress["batch"] >= self.number
        )

    def append(self, table: Table, rows: DataFrame, **write_options) -> None:
        base = table.latest()
        if not self.is_in(base):
            base.append(rows, progress=self.progress, **write_options)

    def upsert(self, table: Table, rows: DataFrame, **write_options) -> None:
        base = table.latest()
        if not self.is_in(base):
            base.upsert(rows, progress=self.progress, **write_options)


class MicroBatchJob(StreamJob):
    """A streaming job that writes each micro-batch to a table using ``foreachBatch``."""

    output_mode = "append"

    def __init__(self, source: DataFrame | CappedTopic, table: Table, checkpoint: str):
        super().__init__(source, table.root, checkpoint)
        self.table = table

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process a batch, which may be empty or a retry. An exception stops the job."""

    def writer(self, stream: str, lease: WriterLease) -> DataStreamWriter:
        is_rate_limited = isinstance(self.source, CappedTopic)
        read_batch = (
            self.source.reader(self.checkpoints.root / stream)
            if is_rate_limited
            else None
        )

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            lease.check()
            if is_rate_limited:
                if self._ends_when_drained and self._drained.is_set():
                    return
                if (rows := read_batch(batch_id)) is None:
                    self._drained.set()
                    return
            # A stateful query disables AQE for its session. Re-enable it, since only batch plans run from here on.
            with session_settings(
                rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                self.process(MicroBatch(rows, stream, batch_id))

        # Load the table now to fail fast on a table type mismatch, instead of in the first batch.
        self.table.latest()
        trigger_df = self.source.clock() if is_rate_limited else self.source
        return trigger_df.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )


class TableJob(MicroBatchJob):
    """Writes exactly one commit per non-empty micro-batch. The table is tied to a single checkpoint."""

    @abstractmethod
    def commit(self, batch: MicroBatch, row_count: int) -> None:
        """Write a cached, non-empty batch. On a retry, some of its writes may already be committed."""

    def writer(self, stream: str, lease: WriterLease) -> DataStreamWriter:
        if self.table.latest().commit.progress.get("stream", stream) != stream:
            raise ValueError(
                f"{self.table.root} was written from another checkpoint; use that one or a new table"
            )
        return super().writer(stream, lease)

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Hook for transforming a batch before it is cached."""
        return rows

    def process(self, batch: MicroBatch) -> None:
        # count() consumes every row, which a stateful query requires to commit its state, even on a retry.
        with cached(self.prepare(batch.rows)) as rows:
            row_count = rows.count()
            if row_count:
                self.commit(replace(batch, rows=rows), row_count)


def _default_state_store_configs(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state store configs: off-heap state in RocksDB, with one store per core.

    The store count is fixed by the first run and a cluster may scale up, so it gets at least MIN_CLUSTER_STATE_STORES.
    """
    prefix = "spark.sql.streaming.stateStore"
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, MIN_CLUSTER_STATE_STORES)
        ),
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
