import re

import numpy as np
import pytest

from rowferry.frames import create_small_df
from rowferry.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    flag_contaminated,
)
from rowferry.llm.jobs import detect_benchmark_leaks, read_table
from rowferry.llm.latent import Passages, compute_latent_basis
from rowferry.llm.text import Texts
from tests.llm.support import TextGenerator, corpus
from tests.support import assert_rows, collect_rows


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    weights = np.linspace(1, 2, 61, dtype=np.float32)
    doc_terms = [
        1 + 12 * (i % 5) + rng.choice(12, 8, replace=False) for i in range(300)
    ]
    matrix = np.array([np.isin(np.arange(61), terms) * weights for terms in doc_terms])
    exact_basis = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).Vh[:5]

    def extract_passages(batch):
        texts = Texts(batch["text"])
        return Passages(texts.data, texts.bounds, 8, weights)

    packed_df = create_small_df(
        spark, [(bytes(terms.tolist()),) for terms in doc_terms[1:]], "text binary"
    )
    queries = Passages(doc_terms[0], np.array([0, 8]), 8, weights)
    df = packed_df.coalesce(3)
    basis = compute_latent_basis(
        df, extract_passages, 1, queries, weights, rank=5, power_iterations=2
    )
    assert basis @ basis.T == pytest.approx(exact_basis.T @ exact_basis, abs=1e-3)


def test_sample_matches_brute_force_substring_search(spark, data_root):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    data_dir = str(data_root / "sf0.1")
    items = [
        normalise(text)
        for _, text in collect_rows(read_table(spark, data_dir, "benchmark"))
    ]
    docs = {
        row[0]: normalise(row[1])
        for row in collect_rows(read_table(spark, data_dir, "documents"))
    }
    expected = [
        (doc_id,)
        for doc_id, text in docs.items()
        if any(item in text for item in items)
    ]
    assert len(expected) > 200
    assert_rows(
        detect_benchmark_leaks(spark, data_dir).filter("contaminated").select("doc_id"),
        expected,
    )


def test_paraphrase_recall_with_latent_rank_below_benchmark_size(spark):
    text_gen = TextGenerator(1)
    items = [(i, text_gen.text(15 + i % 45)) for i in range(300)]
    contaminated = [
        (i, f"{text_gen.text(i)} {text_gen.edited(text, every=4)} {text_gen.text(99)}")
        for i, text in items
    ]
    clean = [
        (1000 + i, f"{text_gen.text(400)} {' '.join(text.split()[2:6])}")
        for i, text in items
    ]
    flags_df = flag_contaminated(
        corpus(spark, contaminated + clean), make_benchmark_df(spark, items)
    )
    matches = collect_rows(flags_df.filter("contaminated").select("doc_id", "item_id"))
    assert all(doc_id == item_id for doc_id, item_id in matches) and len(
        matches
    ) >= 0.97 * len(items)


def test_flags_quote_of_one_third_of_item_but_not_short_phrase(spark):
    text_gen = TextGenerator(4)
    items = [text_gen.words(60) for _ in range(150)]

    def make_text_with_quote(i, num_words):
        quote = " ".join(items[i][i % 41 :][:num_words])
        return f"{text_gen.text(50 + i)} quote {quote} unquote {text_gen.text(99)}"

    quotes = [(i, make_text_with_quote(i, 20)) for i in range(len(items))]
    phrases = [(1000 + i, make_text_with_quote(i, 12)) for i in range(len(items))]
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    flags_df = flag_contaminated(corpus(spark, quotes + phrases), benchmark_df)
    matches = collect_rows(flags_df.filter("contaminated").select("doc_id", "item_id"))
    assert all(doc_id == item_id for doc_id, item_id in matches) and len(
        matches
    ) >= 0.97 * len(items)


def test_flags_all_minimum_length_quotes_even_of_common_words(spark):
    text_gen = TextGenerator(5)
    common_words = "ka lo mi ren tu vas po ile dor nu sha bé".split()
    quotes = [
        text_gen.random.choices(common_words, k=13) if i % 2 else text_gen.words(13)
        for i in range(99)
    ]
    items = [
        " ".join([*text_gen.words(i), *quote, *text_gen.words(40)])
        for i, quote in enumerate(quotes)
    ]
    texts = [
        " ".join([*text_gen.words(i), *quote, *text_gen.words(i)])
        for i, quote in enumerate(quotes)
    ]
    halves = [" ".join(quotes[0][:6]), " ".join(quotes[0][6:])]
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    flags_df = flag_contaminated(corpus(spark, enumerate(texts + halves)), benchmark_df)
    matches_df = flags_df.filter("contaminated").select("doc_id", "item_id")
    assert_rows(matches_df, [(i, i) for i in range(len(items))])


def test_flags_loose_paraphrase_when_answer_is_present(spark):
    text_gen = TextGenerator(2)
    question = text_gen.text(30)
    long_item = text_gen.words(400)
    paraphrase = text_gen.edited(question, every=3)
    texts = [
        f"{paraphrase} It is 4711.",
        f"{paraphrase} Who knows?",
        "4711",
        " ".join(long_item[150:250]),
    ]
    items = [(1, question, "4711"), (2, " ".join(long_item), None)]
    benchmark_df = create_small_df(
        spark, items, "item_id int, text string, answer string"
    )
    flags_df = flag_contaminated(corpus(spark, enumerate(texts)), benchmark_df).filter(
        "contaminated"
    )
    assert_rows(
        flags_df.select("doc_id", "item_id", "answer_found"),
        [(0, 1, True), (3, 2, False)],
    )


def test_edge_case_rows_and_skewed_item(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr("rowferry.llm.decontamination.BLOCK_BYTES", 200)
    text_gen = TextGenerator(3)
    item = text_gen.text(20)
    clean = [(1, None), (2, ""), (3, "yes"), (None, text_gen.text(50))]
    contaminated = [(4, item.upper())] * 2 + [
        (None, item),
        (5, f"{text_gen.text(99_999)} {item}"),
    ]
    contaminated += [
        (i, f"{text_gen.text(9)} {item} {text_gen.text(9)}") for i in range(10, 60)
    ]
    docs = corpus(spark, clean + contaminated)
    benchmark_df = make_benchmark_df(
        spark, [(8, item), (7, item), (7, item), (None, None), (9, "yes")]
    )
    assert_rows(
        flag_contaminated(docs, benchmark_df),
        [(doc_id, False, 0, None, None, None) for doc_id, _ in clean]
        + [(doc_id, True, 2, 7, 1.0, True) for doc_id, _ in contaminated],
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, item)]), LeakSearchConfig(rank=4)
    )
    assert_rows(clean_df, collect_rows(corpus(spark, clean)))


def test_empty_tables(spark):
    assert flag_contaminated(
        corpus(spark, []), make_benchmark_df(spark, [(1, "a b c d e")])
    ).isEmpty()
    docs = corpus(spark, [(1, "a b c d e")])
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 1
