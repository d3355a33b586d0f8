"""Reference SCD Type 2 implementation that applies one change at a time to lists of dicts."""

from collections import defaultdict
from itertools import groupby


def usable(change):
    is_row_change = (
        change["operation"] in ("c", "r", "u", "d") and change["id"] is not None
    )
    return (is_row_change or change["operation"] == "t") and change[
        "cdc_timestamp"
    ] is not None


class HistoryModel:
    def __init__(self, versions=()):
        self.versions = [dict(version) for version in versions]
        self.open = defaultdict(list)
        for version in self.versions:
            if version["is_current"]:
                self.open[version["id"]].append(version)

    def add(self, change):
        version = {
            **change,
            "valid_from": change["cdc_timestamp"],
            "valid_to": None,
            "is_current": True,
        }
        self.versions.append(version)
        self.open[change["id"]].append(version)

    def close(self, change):
        for key in list(self.open) if change["operation"] == "t" else [change["id"]]:
            for version in self.open.pop(key, []):
                version.update(valid_to=change["cdc_timestamp"], is_current=False)

    def apply(self, change):
        if change["operation"] in "udt":
            self.close(change)
        if change["operation"] in "cru" and not self.open[change["id"]]:
            self.add(change)

    def apply_in_order(self, changes, sort_key):
        for _, duplicates in groupby(
            sorted(filter(usable, changes), key=sort_key), key=sort_key
        ):
            self.apply(next(duplicates))
        return self.versions

    def apply_in_phases(self, changes, batch_key, sort_key):
        for _, batch in groupby(
            sorted(filter(usable, changes), key=batch_key), key=batch_key
        ):
            batch = sorted(batch, key=sort_key)
            for truncate in [change for change in batch if change["operation"] == "t"][
                :1
            ]:
                self.apply(truncate)
            by_time = sorted(batch, key=lambda change: change["cdc_timestamp"])
            latest = {
                (change["id"], change["operation"]): change for change in by_time
            }.values()
            for operation in "ud":
                for change in latest:
                    if change["operation"] == operation:
                        self.apply(change)
            for change in [
                change
                for change in latest
                if change["operation"] in "cr" and not self.open[change["id"]]
            ]:
                self.add(change)
        return self.versions
