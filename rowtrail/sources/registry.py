"""The schema registry, read as a table of ``schema_id``, ``subject``, ``version`` and ``schema_json``."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtrail.functions.avro_types import AvroType, load_schema, spark_type
from rowtrail.functions.widening import wider_type

REGISTRY_SCHEMA = "schema_id bigint, subject string, version int, schema_json string"
MAX_CACHED_SCHEMAS = 2_000
MAX_CACHED_CHARACTERS = 32_000_000
MAX_VERSIONS_PER_SUBJECT = 10_000


class RegisteredSchema(NamedTuple):
    schema_id: int
    subject: str
    version: int
    schema_json: str

    @property
    def avro_type(self) -> AvroType:
        return load_schema(self.schema_json)

    @property
    def spark_type(self) -> StructType:
        return spark_type(self.avro_type)


class SchemaRegistry:
    """Provides schema lookups for planning and decoding.

    A small registry is cached in memory and shipped with the decoding tasks. For a larger one, ``held`` is None and
    decoding first filters the registry to the schemas in use.
    """

    def __init__(self, table: DataFrame, max_held: int = MAX_CACHED_SCHEMAS):
        self.table = table.select(*RegisteredSchema._fields)
        self._max_held = max_held
        schemas = [RegisteredSchema(*row) for row in self.table.take(max_held + 1)]
        fits_in_cache = (
            len(schemas) <= max_held
            and sum(len(s.schema_json) for s in schemas) <= MAX_CACHED_CHARACTERS
        )
        self.held = schemas if fits_in_cache else None

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> "SchemaRegistry":
        """Load the registry from a Parquet table."""
        return cls(spark.read.schema(REGISTRY_SCHEMA).parquet(location))

    def narrowed_to(self, schema_ids: DataFrame) -> "SchemaRegistry":
        """Return a registry filtered to the ``schema_id`` values in the given DataFrame."""
        return SchemaRegistry(
            self.table.join(schema_ids.distinct(), "schema_id", "left_semi"),
            self._max_held,
        )

    def has_subject(self, subject: str) -> bool:
        if self.held is None:
            return not self.table.filter(F.col("subject") == subject).isEmpty()
        return any(schema.subject == subject for schema in self.held)

    def listing(self) -> DataFrame:
        """Return each schema's ``schema_id``, ``subject`` and ``version``, with a broadcast hint for small registries."""
        metadata = self.table.drop("schema_json")
        return metadata if self.held is None else F.broadcast(metadata)

    def by_id(self, schema_id: int) -> RegisteredSchema:
        return self._find(schema_id=schema_id)[0]

    def by_subject(self, subject: str, version: int | None = None) -> RegisteredSchema:
        """Return the given version of a subject, defaulting to the latest."""
        return (
            self._find(subject=subject)[-1]
            if version is None
            else self._find(subject=subject, version=version)[0]
        )

    def versions(self, subject: str) -> list[RegisteredSchema]:
        """Return all versions of a subject, oldest first."""
        return self._find(subject=subject)

    def combined_type(self, subject: str) -> StructType:
        """Merge the fields from all versions of a subject into one struct, using the widest type for each."""
        return reduce(
            wider_type, (schema.spark_type for schema in self.versions(subject))
        )

    def _find(self, **filters: int | str) -> list[RegisteredSchema]:
        if self.held is not None:
            matches = [
                s
                for s in self.held
                if all(getattr(s, name) == value for name, value in filters.items())
            ]
        else:
            filtered = reduce(
                DataFrame.where,
                (F.col(name) == value for name, value in filters.items()),
                self.table,
            )
            matches = [
                RegisteredSchema(*row)
                for row in filtered.take(MAX_VERSIONS_PER_SUBJECT + 1)
            ]
        if not 0 < len(matches) <= MAX_VERSIONS_PER_SUBJECT:
            raise LookupError(
                f"the registry has {'too many schemas' if matches else 'no schema'} with {filters}"
            )
        return sorted(matches, key=lambda schema: schema.version)
