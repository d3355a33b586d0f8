import pytest

from rowtrail.session import session_settings


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test twice: once with automatic broadcast joins, and once with the shuffle joins used for large tables."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield
