"""Replays stored rows as a stream in separate deliveries to simulate data arriving over time."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtrail.sources.files import StoragePath
from rowtrail.sources.scratch import create_scratch_folder
from rowtrail.sources.topics import stream_parquet


class Replay:
    """Publishes rows to a stream one delivery at a time, grouped and ordered by the integer ``delivery`` column.

    The rows are staged once, without a shuffle. Jobs that do not need staged arrival should stream the source directly.
    """

    def __init__(self, rows: DataFrame, delivery: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        folder = StoragePath(self._spark, create_scratch_folder(self._spark, "replay"))
        self._staged = folder / "staged"
        self._delivered = folder / "delivered"
        self._delivered.make_folder()
        rows.withColumn("_delivery", delivery).write.partitionBy("_delivery").parquet(
            str(self._staged)
        )
        self._pending = sorted(
            int(name.split("=")[1]) for name in self._staged.names() if "=" in name
        )

    @classmethod
    def in_steps(cls, rows: DataFrame, column: str, num_steps: int) -> "Replay":
        """Create a replay that splits an integer column into equal-width ranges and delivers them in ascending order."""
        min_value, max_value = rows.agg(
            F.coalesce(F.min(column), F.lit(0)), F.coalesce(F.max(column), F.lit(0))
        ).first()
        lower_bounds = [
            min_value + (max_value - min_value + 1) * step // num_steps
            for step in range(num_steps)
        ]
        return cls(
            rows,
            sum(
                F.when(F.col(column) >= bound, 1).otherwise(0) for bound in lower_bounds
            ),
        )

    @property
    def location(self) -> str:
        """The folder that deliveries are published to."""
        return str(self._delivered)

    @property
    def pending(self) -> int:
        """The number of remaining deliveries."""
        return len(self._pending)

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self.location, self._schema)

    def deliver(self) -> int:
        """Publish the next delivery to the stream and return its ID."""
        delivery_id = self._pending.pop(0)
        (self._staged / f"_delivery={delivery_id}").move_to(
            self._delivered / f"{delivery_id:06d}"
        )
        return delivery_id

    def __iter__(self) -> Iterator[int]:
        """Publish one delivery per iteration and yield its ID."""
        while self._pending:
            yield self.deliver()
