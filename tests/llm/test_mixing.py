import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from rowferry.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import corpus
from tests.support import assert_close, assert_rows


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 3600 + [None] * 400 + ["tiny"] * 4
    return corpus(
        spark, [(i, "ten chars.", "en", name) for i, name in enumerate(sources)]
    )


def test_copy_counts_match_poisson_quantiles_and_source_weights(docs):
    weights = {"big": 1, None: 1, "tiny": 2, "absent": 5}
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(docs, weights, epochs=2).collect()
    }
    assert rates == pytest.approx({"big": 2002 / 3600, None: 2002 / 400, "tiny": 1001})

    mixed_rows = mix_sources(docs, weights, epochs=2, seed=7)[
        ["doc_id", "source", "copy_no"]
    ].collect()
    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id", "text")
    ).collect()
    assert sorted((row.doc_id, row.copy_no) for row in mixed_rows) == [
        (doc_id, copy_no)
        for doc_id, source, row_hash in sorted(hashed_rows)
        for copy_no in range(poisson_quantile(rates[source], row_hash % 2**64 / 2**64))
    ]
    source_counts = Counter(row.source for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"big": 2002, None: 2002, "tiny": 4004}, rel=0.08
    )


def test_temperature_flattens_source_distribution(docs):
    shares_df = compute_sampling_rates(docs, temperature=2).select("source", "share")
    assert_close(shares_df, [("big", 60 / 82), (None, 20 / 82), ("tiny", 2 / 82)])


def test_order_is_shuffled_and_depends_only_on_rows_and_seed(docs, without_broadcasts):
    def get_mixed_doc_ids(df, seed=0):
        return mix_sources(df, seed=seed).toArrow()["doc_id"].to_pylist()

    doc_ids = get_mixed_doc_ids(docs)
    assert (
        doc_ids
        == get_mixed_doc_ids(docs.repartition(5))
        != get_mixed_doc_ids(docs, seed=1)
    )
    assert 0.45 < sum(a < b for a, b in zip(doc_ids, doc_ids[1:])) / len(doc_ids) < 0.55


def test_output_is_sorted_across_balanced_partitions_that_scale_with_size(
    docs, monkeypatch
):
    monkeypatch.setattr("rowferry.llm.mixing.CHARS_PER_TASK", 5_000)
    mixed_rows = mix_sources(docs).select("shuffle_key", spark_partition_id()).collect()
    keys, partition_ids = zip(*mixed_rows, strict=True)
    assert list(keys) == sorted(keys)
    assert Counter(partition_ids) == pytest.approx(
        dict.fromkeys(range(9), len(keys) / 9), rel=0.2
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "text"),
        (1, "text"),
        (None, None),
        (2, ""),
        (3, None, None, "no characters"),
    ]
    docs = corpus(spark, rows).withColumn("copy_no", lit("replaced"))
    mixed_df = mix_sources(docs, epochs=30)
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    assert_rows(
        mixed_df.filter("copy_no = 0").select("doc_id"), [(1,), (1,), (None,), (2,)]
    )
    assert (
        mix_sources(corpus(spark, [])).isEmpty()
        and mix_sources(docs, {"absent": 1}).isEmpty()
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
