import pytest

from rowferry.llm.jobs import LANGUAGE_VOCABULARY
from rowferry.llm.pieces import Vocabulary


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, as task startup dominates these operators' many short stages."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(LANGUAGE_VOCABULARY)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcasts so that joins use the same plan as on a large corpus."""
    monkeypatch.setattr("rowferry.llm.corpus.BROADCAST_BYTES", -1)
    monkeypatch.setattr("rowferry.operators.lookup.HOT_SHARE", 0.2)
