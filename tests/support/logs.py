"""Generators for small, randomized CDC logs. All content is synthetic."""

from rowtrail.operators.changes import ChangeLayout
from tests.support.compare import at

CHANGE_SCHEMA = (
    "seq bigint, id bigint, name string, operation string, cdc_timestamp timestamp"
)
LAYOUT = ChangeLayout(keys=("id",), order=("seq",))
VERSION_COLUMNS = ["seq", "id", "name", "valid_from", "valid_to", "is_current"]


def change(seq, operation, key, name=None):
    return {
        "seq": seq,
        "id": key,
        "name": name,
        "operation": operation,
        "cdc_timestamp": at(seq),
    }


def random_log(rng, num_changes, truncates=0.0, keys=20, first=0):
    """Generate a skewed change log in which about a third of the changes have key 0.

    Includes unknown operations, null keys, and null or out-of-order timestamps.
    """
    return [
        {
            "seq": seq,
            "id": (
                rng.choice([0, rng.randrange(keys), rng.randrange(keys)])
                if seq % 31
                else None
            ),
            "name": f"name {seq}",
            "operation": (
                "t" if rng.random() < truncates else rng.choice([*"ccruuuuddm", None])
            ),
            "cdc_timestamp": at(seq + rng.randrange(-3, 3)) if seq % 37 else None,
        }
        for seq in range(first, first + num_changes)
    ]
