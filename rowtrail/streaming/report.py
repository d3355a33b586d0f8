"""Per-batch change metrics, computed in a single pass, and a job health summary across all batches."""

import logging
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.operators.changes import ROUTES, ChangeLayout, Extent
from rowtrail.operators.topic_health import summarize_decode_success
from rowtrail.tables.versioned import Table

log = logging.getLogger(__name__)


@dataclass
class BatchReport:
    """Row counts for a batch: ``operations`` by code (including ``other`` and ``none``) and ``failures`` by cause."""

    operations: Counter = field(default_factory=Counter)
    failures: Counter = field(default_factory=Counter)
    examples: dict[str, str] = field(default_factory=dict)
    extent: Extent = Extent()

    @classmethod
    def of(cls, changes: DataFrame, layout: ChangeLayout) -> "BatchReport":
        """Build a report from flattened changes, which may include the ``failure`` column from ``decode_changes``."""
        status = example = F.lit(None).cast("string")
        if "failure" in changes.columns:
            status = F.col("failure.status")
            example = F.expr(
                "concat(failure.error, ' (first bytes ', failure.first_bytes_hex, ')')"
            )
        operation = F.col(layout.operation)
        code_col = (
            F.when(layout.has(*ROUTES), operation)
            .when(operation.isNull(), "none")
            .otherwise("other")
        )
        stats_df = changes.groupBy(status, code_col).agg(
            F.count("*"), F.min(example), *Extent.aggregates(changes, layout)
        )
        report = cls()
        # Safe to collect: there is at most one row per operation code and failure cause.
        for cause, code, count, sample_error, *extent_values in stats_df.collect():
            report.operations[code] += count
            report.extent = report.extent.plus(Extent(*extent_values))
            if cause:
                report.failures[cause] += count
                report.examples[cause] = sample_error
        return report

    @property
    def metrics(self) -> dict[str, int]:
        """The metrics stored with the commit. Tombstones count as successes."""
        total = self.operations.total()
        errors = self.failures.total()
        return {
            "messages": total,
            "successes": total - errors,
            "errors": errors,
            **{
                f"operation_{code}": count
                for code, count in sorted(self.operations.items())
            },
            **{
                f"error_{cause}": count
                for cause, count in sorted(self.failures.items())
            },
        }

    def log(self, prefix: str) -> None:
        log.info(
            "%s: %s",
            prefix,
            ", ".join(f"{name}={count}" for name, count in self.metrics.items()),
        )
        for cause, count in sorted(self.failures.items()):
            log.warning(
                "%s: %d undecodable (%s), such as: %s",
                prefix,
                count,
                cause,
                self.examples[cause],
            )


def summarize_job_health(table: Table) -> DataFrame:
    """Summarize all batches committed by a decoding job in a single row, using ``summarize_decode_success``."""
    batch_commits = table.commits().filter("operation != 'rebuild'")
    counts = batch_commits.selectExpr(
        "metrics['successes'] AS successes", "metrics['errors'] AS errors"
    )
    return summarize_decode_success(
        counts.withColumn("total", F.expr("successes + errors"))
    )
