"""Binary search over a small sorted list embedded in the query plan as literals."""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SortedRows:
    """A bounded list of sorted rows, stored as literals that every task can search without a join."""

    def __init__(self, rows: list[str], sort_keys: list[str], schema: StructType):
        self._rows = rows
        self._row_type = schema["row"].dataType
        self._sort_keys = sort_keys
        self._key_type = schema["sort_key"].dataType

    @classmethod
    def fetch(cls, rows: DataFrame, at_most: int) -> "SortedRows | None":
        """Collect the rows, sorted by all columns, or return None if there are more than ``at_most``."""
        sorted_df = rows.select(
            F.struct("*").alias("row"), _sort_key(rows.schema).alias("sort_key")
        ).orderBy("sort_key")
        json_rows = sorted_df.select(
            F.to_json("row", LOSSLESS_JSON_OPTIONS),
            F.to_json("sort_key", LOSSLESS_JSON_OPTIONS),
        ).take(at_most + 1)
        if len(json_rows) > at_most:
            return None
        return cls(
            [row for row, _ in json_rows],
            [key for _, key in json_rows],
            sorted_df.schema.toNullable(),
        )

    @property
    def size(self) -> int:
        return len(self._rows)

    def count_distinct(self, columns: Sequence[str]) -> int:
        return len(
            {
                json.dumps([row.get(name) for name in columns])
                for row in map(json.loads, self._rows)
            }
        )

    def column(self, name: str) -> Column:
        """Return the named column's values as an array."""
        return _array_literal(self._rows, self._row_type)[name]

    def at(self, index: Column | int) -> Column:
        """Return the row at a zero-based index as a struct, or null if the index is out of bounds."""
        return F.get(_array_literal(self._rows, self._row_type), index)

    def with_rank(
        self, rows: DataFrame, name: str, where: Column | None = None
    ) -> DataFrame:
        """Add a rank column: the number of stored rows that sort at or before each row, matching columns by name.

        The rank is null for rows that do not satisfy ``where``. Each level of the search tree is a separate
        projection which, unlike a loop, stays within Spark codegen.
        """
        node_index = F.col(name)
        root_index = F.lit(0) if where is None else F.when(where, 0)
        rows = rows.withColumns(
            {
                "_sort_key": _sort_key(self._row_type).cast(self._key_type),
                name: root_index,
            }
        )
        for bit in reversed(range(self.size.bit_length())):
            level_keys = _array_literal(
                self._sort_keys[(1 << bit) - 1 :: 2 << bit], self._key_type
            )
            rows = rows.withColumn(
                name,
                node_index * 2
                + F.when(
                    F.get(level_keys, node_index) <= F.col("_sort_key"), 1
                ).otherwise(0),
            )
        # The explode blocks predicate pushdown: a pushed-down filter on the rank would double in size at every level.
        return rows.withColumn(name, F.explode(F.array(node_index))).drop("_sort_key")


def _array_literal(json_rows: list[str], element_type: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"),
        ArrayType(element_type),
        LOSSLESS_JSON_OPTIONS,
    )


def _sort_key(schema: StructType) -> Column:
    """Build a flat struct with the same sort order as the columns. Spark compares flat structs many times faster."""
    return F.expr(
        f"struct({', '.join(f'{leaf} AS _{index}' for index, leaf in enumerate(_flatten_fields(schema)))})"
    )


def _flatten_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield f"{path} IS NOT NULL"
            yield from _flatten_fields(field.dataType, f"{path}.")
        else:
            yield path
