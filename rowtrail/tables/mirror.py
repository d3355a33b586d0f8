"""A mirror of the source table: its current rows, without history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtrail.functions.search import SortedRows
from rowtrail.operators.changes import ChangeLayout
from rowtrail.operators.keyed import first_per_key
from rowtrail.tables.versioned import Snapshot, Table


def upsert_mirror(mirror: Table, changes: DataFrame, layout: ChangeLayout) -> Snapshot:
    """Apply a change log to a keyed table in one commit, using each key's latest change after the last truncate.

    A create, snapshot read or update upserts the row with its order columns; a delete removes it. Existing rows are
    not read, so the cost depends only on the size of the log. The operation is idempotent.
    """
    if layout.scope:
        raise ValueError(
            "a mirror holds one source table, so its layout cannot have a scope"
        )
    position = F.struct(*layout.order)
    newest_first = [F.desc(name) for name in layout.order]
    truncates = changes.filter(layout.has("t")).select(*layout.order)
    last_truncate = SortedRows.fetch(
        truncates.orderBy(*newest_first).limit(1), at_most=1
    )

    row_changes = changes.filter(layout.changes_a_row())
    if last_truncate.size:
        row_changes = row_changes.filter(position > last_truncate.at(0))
    latest_changes = first_per_key(row_changes, layout.identity, newest_first)
    upserts = latest_changes.filter(~layout.has("d")).select(
        *layout.kept_columns(changes)
    )
    if last_truncate.size:
        return mirror.latest().replace_live(upserts, "truncate and upsert")
    return mirror.latest().upsert(
        upserts,
        removed=row_changes.filter(layout.has("d")).select(*layout.identity).distinct(),
    )
