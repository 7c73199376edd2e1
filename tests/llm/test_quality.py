import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import expr

from rowferry.llm import kneser_ney
from rowferry.llm.jobs import assess_document_quality, read_table
from rowferry.llm.quality import BASE_COUNTS_SQL, assess_quality
from tests.llm.support import TextGenerator, corpus
from tests.support import assert_rows, collect_rows


class ReferenceKneserNeyModel:
    """Reference implementation of modified Kneser-Ney smoothing from the textbook formulas."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            count_freqs, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[length] = [
                0,
                *(self.discount(count_freqs, n) for n in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xff" else 1
            counts = lower_order_counts

    @staticmethod
    def discount(count_freqs: Counter, n: int) -> float:
        if not count_freqs[n] or not count_freqs[1] + count_freqs[2]:
            return n / 2
        estimate = (
            n
            - (n + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[n + 1]
            / count_freqs[n]
        )
        return estimate if 0 < estimate < n else n / 2

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xff" * (self.order - 1) + (text or "").encode()
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if ngram[1:] else 1 / 256
        if not (next_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3)]
            for byte, count in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            next_counts.values()
        )


def reference_base_counts(docs_df) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return connection.execute(BASE_COUNTS_SQL).fetchall()


def test_log_likelihoods_match_reference_for_seen_and_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr("rowferry.llm.kneser_ney.HEAD_ENTRIES", 150)
    monkeypatch.setattr("rowferry.llm.kneser_ney.SHARD_ENTRIES", 300)
    training_texts = {
        "xa": [TextGenerator(1).text(400), "ka", None],
        None: [TextGenerator(2, "öt ei ka").text(90)],
    }
    training_rows = [
        (text, lang) for lang, texts in training_texts.items() for text in texts
    ]
    model = kneser_ney.train(
        corpus(spark, [(None, *row) for row in training_rows]), order=4
    )
    assert 0 < len(model.head[0]) <= 150 and model.shard_count > 2

    rows = [
        *training_rows,
        (TextGenerator(3).text(50) + " 漢?", "xa"),
        ("kalo", None),
        ("", "xa"),
        ("new", "xz"),
    ]
    docs_df = corpus(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])[
        ["doc_id", "text", "lang"]
    ]
    scored_rows = collect_rows(
        kneser_ney.log_likelihoods(docs_df, model).select("doc_id", "log_likelihood")
    )
    for (text, lang), (_, actual) in zip(rows, scored_rows, strict=True):
        reference = ReferenceKneserNeyModel(training_texts.get(lang, []), order=4)
        next_byte_probs = [
            reference.probability(b" ka" + bytes([byte])) for byte in range(256)
        ]
        assert sum(next_byte_probs) == pytest.approx(1)
        expected = sum(
            math.log(reference.probability(ngram)) for ngram in reference.grams(text)
        )
        assert actual == pytest.approx(expected)


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, sample_dir):
    quality_df = assess_document_quality(spark, sample_dir)
    expected = reference_base_counts(read_table(spark, sample_dir, "documents"))
    assert_rows(quality_df.select(quality_df.columns[:7]), expected)
    labelled_df = quality_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    by_label = labelled_df.filter("NOT base_failed").groupBy("quality")
    keep_rates = dict(by_label.agg(expr("avg(int(kept))")).collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_edge_case_rows_with_fixed_and_learned_bands(spark):
    generator = TextGenerator(4, "kam lo mir ren tu vas po ile dor nu sha bé ex yth")
    valid_rows = [(doc_id, generator.text(80)) for doc_id in range(100, 160)] + [
        (1, generator.text(30_000))
    ]
    unique_words = [f"w{i}" for i in range(50)]
    singleton_lang_rows = [
        (2, " ".join(unique_words), None),
        (3, " ".join(unique_words[:45] + unique_words[:15]), "xb"),
    ]
    base_failures = [
        (4, None),
        (5, ""),
        (6, " ".join(unique_words[:49])),
        (7, "a a a a"),
        (8, " ".join(unique_words[:44] + unique_words[:15])),
        (9, "é#\n \né#\n \n<x>\x0by\u00a0z\r\né#\r"),
    ]
    # Synthetic outliers: random noise and repetitive boilerplate.
    outliers = [(10, " ".join(generator.random.randbytes(6).hex() for _ in range(60)))]
    outliers += [
        (11, " ".join(generator.random.choices("lo tu po nu ex kam mir".split(), k=50)))
    ]
    docs_df = corpus(spark, valid_rows + singleton_lang_rows + base_failures + outliers)
    model = kneser_ney.train(docs_df, order=3)
    quality_df = assess_quality(docs_df, model, fixed_bands={"xb": (0.0, 0.1)})
    assert_rows(
        quality_df.select(quality_df.columns[:7]), reference_base_counts(docs_df)
    )
    rejected_df = quality_df.filter("NOT kept").select("doc_id", "base_failed")
    out_of_band = [(3, False), (10, False), (11, False)]
    assert_rows(
        rejected_df, [(doc_id, True) for doc_id, _ in base_failures] + out_of_band
    )
    noisy_df = docs_df.union(corpus(spark, [(None, outliers[0][1])] * 40))
    expected_noise_rows = collect_rows(quality_df.filter("doc_id = 10"))
    assert_rows(
        assess_quality(noisy_df, model).filter("doc_id = 10"), expected_noise_rows
    )
    duplicates_df = corpus(spark, [(None, valid_rows[0][1])] * 2)
    assert_rows(
        assess_quality(duplicates_df, model).select("doc_id", "kept"),
        [(None, True)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus(spark, [])
    assert assess_quality(docs_df, kneser_ney.train(docs_df, order=2)).isEmpty()
