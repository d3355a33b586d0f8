"""A versioned Parquet table with atomic, numbered commits.

Each commit is one Spark write to a new directory, followed by a small JSON manifest listing the directories that now
make up the table. Readers use the latest manifest, so they never see a partial write, and can time travel to any
earlier version by number. Files are never modified or deleted.

Rows are either *settled* or *live*. Settled rows are append-only, apart from occasional retractions (*withdrawn* rows).
Live rows have a key, and a later commit can upsert or delete a key's rows by writing only that key. Readers drop stale
rows of either kind with an anti join (merge-on-read).
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, LongType, StructField, StructType

from rowtrail.functions.ranges import build_range_predicate
from rowtrail.functions.widening import conform_to_schema, wider_type
from rowtrail.operators.keyed import join_by_key
from rowtrail.sources.files import StoragePath

MAX_PARTS = 16
# Up to this many rows, range-partitioning a write or pruning a read by key costs more than it saves.
SMALL_ROWS = 100_000
ROW_KINDS = ("settled", "live", "withdrawn")
COMMIT_LIST_SCHEMA = "version bigint, committed_at timestamp, operation string, metrics map<string,bigint>"
_METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_removed", BooleanType()),
]


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. No data from the failed write is visible."""


class WrongTable(ValueError):
    """The existing table does not match what the caller expects, for example because its keys differ."""


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files, with its row count and DDL schema."""

    folder: str
    rows: int
    schema: str


@dataclass(frozen=True)
class Commit:
    """The contents of a commit manifest. ``progress`` is a writer-defined checkpoint of the input consumed so far."""

    version: int = -1
    committed_at: str = ""
    operation: str = ""
    metrics: dict[str, int] = field(default_factory=dict)
    schema: str = ""
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    settled: Sequence[Part] = ()
    live: Sequence[Part] = ()
    withdrawn: Sequence[Part] = ()
    withdrawn_by: Sequence[str] = ()
    progress: dict = field(default_factory=dict)


class Table:
    """A versioned table at a storage location.

    Args:
        keys: the key columns of live rows. If given, an existing table with different keys is rejected.
        partition_by: the partition columns. Only used by the commit that creates the table.
        sort_by: the sort columns for writes, so that filters on them can skip files and pages.
        known_version: a version known to exist, from which to start searching for the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        known_version: int = -1,
    ):
        self.spark = spark
        self.root = StoragePath(spark, location)
        self.keys, self.sort_by = keys, sort_by
        self._newest = Commit(keys=keys, partition_by=partition_by)
        self._known_version = known_version

    def latest(self) -> "Snapshot":
        """Return the latest snapshot, or an empty one to commit against if the table does not exist yet."""
        version = max(self._newest.version, self._known_version)
        step = 1
        while step:
            if self.commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._newest.version:
            self._newest = self.at(version).commit
        if self.keys and list(self.keys) != list(self._newest.keys):
            raise WrongTable(
                f"the table at {self.root} has the keys {list(self._newest.keys)}, not {list(self.keys)}"
            )
        return Snapshot(self, self._newest)

    def at(self, version: int) -> "Snapshot":
        """Return the snapshot as of the given version."""
        path = self.commit_file(version)
        if not path.exists():
            raise FileNotFoundError(f"{self.root} has no version {version}")
        manifest = json.loads(path.read_text())
        parts = {
            kind: [Part(**part) for part in manifest.get(kind, ())]
            for kind in ROW_KINDS
        }
        return Snapshot(self, Commit(**manifest | parts))

    def read(self, version: int | None = None) -> DataFrame:
        return (self.latest() if version is None else self.at(version)).rows()

    def read_as(self, schema: str) -> DataFrame:
        """Read the latest rows conformed to a DDL schema. The result is empty if nothing has been committed yet."""
        snapshot = self.latest()
        if not snapshot.exists:
            return self.spark.createDataFrame([], schema)
        return conform_to_schema(snapshot.rows(), StructType.fromDDL(schema))

    def commits(self) -> DataFrame:
        """Return the commit log: one row per commit, with its version, timestamp, operation and metrics."""
        latest = self.latest()
        if not latest.exists:
            return self.spark.createDataFrame([], COMMIT_LIST_SCHEMA)
        # Without the version filter, Spark would treat earlier and later listings of this directory as the same scan.
        commit_log = self.spark.read.schema(COMMIT_LIST_SCHEMA).json(
            f"{self.root}/commits"
        )
        return commit_log.filter(F.col("version") <= latest.commit.version)

    def commit_file(self, version: int) -> StoragePath:
        return self.root / f"commits/{version:012d}.json"


class Snapshot:
    """One version of a table. A write commits the next version, and fails if another writer has already committed it.

    Every write takes ``operation``, a label for the commit log, and optionally ``metrics`` (numbers, or aggregates
    observed during the write), ``progress``, ``expected_rows`` (an estimate that decides whether to range-partition
    the write) and ``withdrawn``: a DataFrame identifying settled rows to retract, which must always use the same
    columns. The schema evolves to include new columns and widened types.
    """

    def __init__(self, table: Table, commit: Commit):
        self.table, self.commit = table, commit

    @property
    def exists(self) -> bool:
        return self.commit.version >= 0

    @property
    def schema(self) -> StructType:
        return _schema(self.commit.schema)

    @property
    def stored_live_rows(self) -> int:
        """An upper bound on the number of live rows, computed from metadata alone."""
        return sum(part.rows for part in self.commit.live)

    def rows(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.table.root}")
        return self.settled_rows().union(self.live_rows())

    def settled_rows(self) -> DataFrame:
        rows = self._scan(self.commit.settled).drop("_version", "_removed")
        join_keys = self.commit.withdrawn_by
        if not self.commit.withdrawn:
            return rows
        return join_by_key(
            rows,
            self._scan(self.commit.withdrawn).select(*join_keys),
            join_keys,
            "left_anti",
        )

    def live_rows(
        self, keys_df: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return live rows, optionally semi-joined to ``keys_df`` and filtered by ``where``, both on key columns."""
        return (
            self._newest_rows(self.commit.live, keys_df, where)
            .filter("NOT _removed")
            .drop("_version", "_removed")
        )

    def key_filter(self, rows: DataFrame) -> Column:
        """Build a predicate that matches all keys in ``rows`` and prunes most others from a large, sorted table."""
        row_count = self.stored_live_rows + sum(
            part.rows for part in self.commit.settled
        )
        return (
            build_range_predicate(rows, self.commit.keys[0])
            if row_count > SMALL_ROWS
            else F.lit(True)
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the rows written after ``version`` that the table still stores."""
        base_commit = self.table.at(version).commit if version >= 0 else Commit()
        base_parts = (*base_commit.settled, *base_commit.live)
        rows = self._scan(
            [
                part
                for part in (*self.commit.settled, *self.commit.live)
                if part not in base_parts
            ]
        )
        return rows.filter(f"_version > {version} AND NOT _removed").drop(
            "_version", "_removed"
        )

    def note(
        self, operation: str, metrics: Mapping[str, int], progress: dict | None = None
    ) -> "Snapshot":
        """Write a metadata-only commit with metrics and progress."""
        return self._publish(self.commit, operation, dict(metrics), progress)

    def append(
        self, rows: DataFrame, operation: str = "append", **options
    ) -> "Snapshot":
        """Append settled rows."""
        return self._commit(rows, F.lit(True), None, operation, **options)

    def upsert(
        self,
        rows: DataFrame,
        operation: str = "upsert",
        *,
        removed: DataFrame | None = None,
        settled: Column | None = None,
        **options,
    ) -> "Snapshot":
        """Replace the live rows of every key in ``rows`` or ``removed``. Rows matching ``settled`` are appended."""
        if not self.commit.keys:
            raise ValueError(f"the table at {self.table.root} has no key to upsert by")
        return self._commit(
            rows, settled, removed if self.commit.live else None, operation, **options
        )

    def replace_live(
        self,
        rows: DataFrame,
        operation: str,
        *,
        settled: Column | None = None,
        **options,
    ) -> "Snapshot":
        """Replace all live rows. Rows matching ``settled`` are appended as settled rows instead."""
        return Snapshot(self.table, replace(self.commit, live=()))._commit(
            rows, settled, None, operation, **options
        )

    def overwrite(
        self,
        rows: DataFrame,
        operation: str = "overwrite",
        *,
        settled: Column | None = None,
        **options,
    ) -> "Snapshot":
        """Replace all rows and the schema. Earlier versions stay readable."""
        base_commit = replace(
            self.commit, settled=(), withdrawn=(), schema=_to_nullable_ddl(rows.schema)
        )
        return Snapshot(self.table, base_commit).replace_live(
            rows, operation, settled=settled, **options
        )

    def _commit(
        self,
        rows: DataFrame,
        settled: Column | None,
        removed: DataFrame | None,
        operation: str,
        metrics: Mapping[str, Column | int] | None = None,
        progress: dict | None = None,
        withdrawn: DataFrame | None = None,
        expected_rows: int = 0,
    ) -> "Snapshot":
        version, schema, metrics = (
            self.commit.version + 1,
            wider_type(self.schema, rows.schema),
            dict(metrics or {}),
        )
        withdrawn_by = (
            self.commit.withdrawn_by if withdrawn is None else withdrawn.columns
        )
        pending = Snapshot(
            self.table,
            replace(
                self.commit, schema=_to_nullable_ddl(schema), withdrawn_by=withdrawn_by
            ),
        )
        kind = (
            F.lit("live")
            if settled is None
            else F.when(settled, "settled").otherwise("live")
        )
        tagged_df = conform_to_schema(rows, schema).withColumns(
            {"_kind": kind, "_removed": F.lit(False)}
        )
        removed = None if removed is None else removed.select(*self.commit.keys)
        for kind, deletes in (("live", removed), ("withdrawn", withdrawn)):
            if deletes is not None:
                tombstones = conform_to_schema(deletes, schema).withColumns(
                    {"_kind": F.lit(kind), "_removed": F.lit(True)}
                )
                tagged_df = tagged_df.union(tombstones)
        aggregates = [
            value.alias(name)
            for name, value in metrics.items()
            if isinstance(value, Column)
        ]
        tagged_df = tagged_df.withColumn("_version", F.lit(version).cast("long"))
        new_parts, observed = pending._write(tagged_df, expected_rows, aggregates)
        parts = {
            kind: pending._folded([*getattr(self.commit, kind), *new_parts[kind]], kind)
            for kind in ROW_KINDS
        }
        return self._publish(
            replace(pending.commit, **parts), operation, metrics | observed, progress
        )

    def _publish(
        self,
        pending: Commit,
        operation: str,
        metrics: dict[str, int],
        progress: dict | None,
    ) -> "Snapshot":
        version = self.commit.version + 1
        commit = replace(
            pending,
            version=version,
            operation=operation,
            metrics=metrics,
            progress=self.commit.progress if progress is None else progress,
            committed_at=datetime.now(UTC).isoformat(),
        )
        try:
            self.table.commit_file(version).publish_text(json.dumps(asdict(commit)))
        except FileExistsError:
            raise ConcurrentCommitError(
                f"another writer has committed version {version} of {self.table.root}"
            ) from None
        return Snapshot(self.table, commit)

    def _write(
        self, df: DataFrame, expected_rows: int, aggregates: Sequence[Column] = ()
    ) -> tuple[dict[str, list[Part]], dict]:
        """Write rows to a new directory. Return its non-empty parts by kind, and the observed aggregates."""
        folder = f"_write={uuid.uuid4().hex}"
        observation = Observation()
        partition_cols = ["_kind", *self.commit.partition_by]
        sort_cols = [name for name in self.table.sort_by if name in df.columns]
        if sort_cols and expected_rows > SMALL_ROWS:
            # The hash lets a skewed key be split across range partitions.
            atomic_cols = [
                f"`{column.name}`"
                for column in df.schema
                if isinstance(column.dataType, AtomicType)
            ]
            df = df.repartitionByRange(
                *partition_cols, *sort_cols, F.xxhash64(*atomic_cols)
            )
        counts = [
            F.expr(f"count_if(_kind = '{kind}')").alias(f"_{kind}")
            for kind in ROW_KINDS
        ]
        df = df.observe(observation, *counts, *aggregates)
        output_df = (
            df.sortWithinPartitions(*partition_cols, *sort_cols) if sort_cols else df
        )
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self.table.root}/data/{folder}"
        )
        observed = dict(observation.get)
        parts = {
            kind: Part(
                f"{folder}/_kind={kind}", observed.pop(f"_{kind}"), self.commit.schema
            )
            for kind in ROW_KINDS
        }
        return {
            kind: [part] if part.rows else [] for kind, part in parts.items()
        }, observed

    def _folded(self, parts: list[Part], kind: str) -> list[Part]:
        """Compact the newest parts into one once ``MAX_PARTS`` is exceeded. Much larger older parts are skipped."""
        if len(parts) <= MAX_PARTS:
            return parts
        start = len(parts) - 2
        while start and parts[start - 1].rows <= 2 * sum(
            part.rows for part in parts[start:]
        ):
            start -= 1
        rows = (
            self._newest_rows(parts[start:])
            if kind == "live"
            else self._scan(parts[start:])
        )
        if start == 0 and kind == "live":
            rows = rows.filter("NOT _removed")
        expected_rows = sum(part.rows for part in parts[start:])
        new_parts, _ = self._write(
            rows.withColumn("_kind", F.lit(kind)).hint("rebalance"), expected_rows
        )
        return parts[:start] + new_parts[kind]

    def _newest_rows(
        self,
        parts: Sequence[Part],
        keys_df: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return each key's rows, or its tombstone, from the latest commit that wrote the key.

        The oldest part cannot supersede any other, so it is skipped when computing the latest version per key.
        """

        def scan(selected_parts: Sequence[Part]) -> DataFrame:
            rows = (
                self._scan(selected_parts)
                if where is None
                else self._scan(selected_parts).filter(where)
            )
            return (
                rows
                if keys_df is None
                else join_by_key(rows, keys_df, keys_df.columns, "left_semi")
            )

        if len(parts) < 2:
            return scan(parts)
        latest_versions = (
            scan(parts[1:])
            .groupBy(*self.commit.keys)
            .agg(F.max("_version").alias("_newest"))
        )
        return join_by_key(
            scan(parts),
            latest_versions,
            self.commit.keys,
            "left_anti",
            F.expr("_version < _newest"),
        )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read each part unfiltered, using the schema it was written with, and widen it to the current schema."""
        spark = self.table.spark
        data_path = f"{self.table.root}/data"
        target_schema = StructType([*self.schema, *_METADATA_FIELDS])
        scans = [
            spark.read.schema(StructType([*_schema(schema), *_METADATA_FIELDS]))
            .option("basePath", data_path)
            .parquet(
                *(
                    f"{data_path}/{part.folder}"
                    for part in parts
                    if part.schema == schema
                )
            )
            .drop("_write", "_kind")
            for schema in dict.fromkeys(part.schema for part in parts)
        ]
        return reduce(
            DataFrame.union,
            (
                conform_to_schema(scan, target_schema)
                for scan in scans or [spark.range(0).select().limit(0)]
            ),
        )


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


@lru_cache(maxsize=256)
def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl) if ddl else StructType()
