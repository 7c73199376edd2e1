import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from rowferry.session import build_session
from rowferry.sources.parquet import ParquetTarget

# Tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def target(spark, tmp_path) -> ParquetTarget:
    return ParquetTarget(spark, str(tmp_path / "target"))


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, monkeypatch):
    """Run a test twice: with the default settings and with lookup broadcasts disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr("rowferry.operators.lookup.BROADCAST_BYTES", -1)
        monkeypatch.setattr("rowferry.operators.lookup.HOT_SHARE", 0.2)
