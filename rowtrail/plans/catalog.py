"""Catalog of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtrail.plans.changes import batches, envelopes
from rowtrail.plans.history import merges, quality, reads
from rowtrail.plans.streams import decoding as decoding_streams
from rowtrail.plans.streams import history, state
from rowtrail.plans.topics import decoding, monitoring

MODULES = (
    history,
    decoding_streams,
    state,
    decoding,
    monitoring,
    envelopes,
    batches,
    merges,
    reads,
    quality,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
