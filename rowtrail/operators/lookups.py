"""Skew-tolerant joins from a large DataFrame to a lookup table with few rows per key.

They scale even when one key has a third of the rows. All joins are null-safe, and the result keeps only the large
side's join key columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rowtrail.operators.keyed import join_by_key
from rowtrail.sources.scratch import materialize

BYTES_PER_FIELD = 8


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join on salted keys, distributing each key's rows across all tasks by a hash of the ``spread_by`` columns.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead. Finding those
    salts takes a second pass over a few columns of ``df``, which should therefore be cheap to read.
    """
    salt_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salt_count)))
    replicated_lookup = join_by_key(
        salted.select(*keys, "_salt").distinct(), lookup, keys, "inner"
    )
    return join_by_key(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A lookup table materialized to shared storage, with size statistics for choosing a broadcast or shuffle join."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def store(cls, df: DataFrame) -> "Lookup":
        """Materialize a DataFrame, collecting its row count and estimated size in bytes in the same pass."""
        row_size = sum(
            _estimate_bytes(F.col(f"`{field.name}`"), field.dataType)
            for field in df.schema
        )
        metrics = Observation()
        materialized = materialize(
            df.observe(
                metrics, F.count("*").alias("count"), F.sum(row_size).alias("size")
            )
        )
        return cls(materialized, metrics.get["count"], metrics.get["size"] or 0)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        return replace(self, rows=self.rows.withColumnsRenamed(dict(column_mapping)))

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size <= self.rows.sparkSession._jconf.autoBroadcastJoinThreshold()

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        spread_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Join ``df`` to this table. Pass ``spread_by`` to enable salting if the join keys may be skewed."""
        if self.is_small:
            return join_by_key(df, F.broadcast(self.rows), keys, how)
        if spread_by:
            return join_salted(df, self.rows, keys, spread_by, how)
        return join_by_key(df, self.rows, keys, how)

    def shuffle_join(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join with a shuffle hash join, which avoids a sort and gives the same plan at any size.

        Intended for a wide ``df`` and a narrow lookup table that grows in proportion to it.
        """
        return join_by_key(df, self.rows.hint("shuffle_hash"), keys, how)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return _estimate_bytes(F.to_json(value), StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return (
            F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + BYTES_PER_FIELD
        )
    return F.lit(BYTES_PER_FIELD)
