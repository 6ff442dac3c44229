import pytest

from tonegauge.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest, set_conf) -> None:
    """Run a test with broadcast joins, then with the shuffle joins used for tables too large to broadcast."""
    if request.param == "shuffled":
        set_conf(BROADCAST_LIMIT_SETTING, "0")
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
