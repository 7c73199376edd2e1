import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowferry.llm import suffix_dedup
from rowferry.llm.corpus import text_key
from rowferry.llm.jobs import read_table, dedupe_document_substrings
from rowferry.llm.suffix_dedup import remove_repeated_substrings, find_repeated_passages
from tests.llm.support import TextGenerator, corpus
from tests.support import assert_rows, collect_rows


def reference_window_dedup(docs: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    window_counts = Counter(window for windows in hashes for window in windows)
    results = []
    for (doc_id, _), text, windows in zip(docs, texts, hashes):
        duplicate_mask = bytearray(len(text))
        for offset in (
            i for i, window in enumerate(windows) if window_counts[window] > 1
        ):
            duplicate_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(text), [s for s, _ in spans], [e for _, e in spans], deduped)
        )
    return results


def reference_passage_dedup(docs: list[tuple], length: int) -> list[tuple]:
    texts = [tuple((text or "").encode().split()) for _, text in docs]
    hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    window_counts = Counter(window for windows in hashes for window in windows)
    results = []
    for (doc_id, _), words, windows in zip(docs, texts, hashes):
        duplicate_mask = bytearray(len(words))
        for offset in (
            i for i, window in enumerate(windows) if window_counts[window] > 1
        ):
            duplicate_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append((doc_id, [s for s, _ in spans], [e for _, e in spans]))
    return results


def test_sample_dedup_matches_brute_force_reference(spark, sample_dir):
    docs = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    repeated_word_counts = [
        sum(ends) - sum(starts) for _, starts, ends in reference_passage_dedup(docs, 51)
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(starts),
            sha256(deduped).hexdigest(),
            repeated_words,
        )
        for (doc_id, size, starts, _, deduped), repeated_words in zip(
            reference_window_dedup(docs, 400), repeated_word_counts
        )
    ]
    assert_rows(dedupe_document_substrings(spark, sample_dir), expected)


def test_reports_passage_over_50_words_even_if_too_short_to_remove(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50))
    )
    texts = [
        f"ka {passage} lo",
        f"mi ren {passage}",
        f"tu {short_passage} vas",
        f"po {short_passage} ile",
    ]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, len(text), 0, 0, sha256(text.encode()).hexdigest(), repeated_words)
        for doc_id, (text, repeated_words) in enumerate(zip(texts, (51, 51, 0, 0)))
    ]
    assert_rows(dedupe_document_substrings(spark, str(tmp_path)), expected)


def test_finds_passages_regardless_of_whitespace_ids_and_frequency(
    spark, without_broadcasts
):
    generator = TextGenerator(4)
    a, b, c, common = (generator.words(size) for size in (12, 30, 11, 40))
    docs = [
        (1, None),
        (2, " \n"),
        (3, " ".join(a)),
        (3, "\t\r\n".join(["é", *a, "ü"])),
        (None, " ".join(b)),
        (None, " ".join(b)),
        (4, " ".join(c)),
        (5, " ".join(c)),
        (6, "z " * 12),
        (7, "y " * 13),
        *(
            (8, " ".join(generator.words(i % 7) + common + [str(i)]))
            for i in range(200)
        ),
        *(
            (9, " ".join(generator.random.choices("ab", k=size)))
            for size in range(0, 120, 3)
        ),
    ]
    docs_df = corpus(spark, docs)
    expected_spans = reference_passage_dedup(docs, 12)
    passages_df = docs_df.select("doc_id", text_key()).join(
        find_repeated_passages(docs_df, 12), "text_key"
    )
    assert_rows(passages_df.drop("text_key"), [row for row in expected_spans if row[1]])
    expected = [
        (doc_id, size, sum(ends) - sum(starts), *dedup_fields)
        for (doc_id, size, *dedup_fields), (_, starts, ends) in zip(
            reference_window_dedup(docs, 400), expected_spans
        )
    ]
    assert_rows(remove_repeated_substrings(docs_df, passage_words=12), expected)


def test_dedup_matches_reference_on_binary_alphabet(spark, without_broadcasts):
    choices = random.Random(1).choices
    docs = [(size, "".join(choices("ab", (3, 1), k=size))) for size in range(0, 600, 7)]
    assert_rows(
        remove_repeated_substrings(corpus(spark, docs), 32),
        reference_window_dedup(docs, 32),
    )


def test_splitting_hot_keys_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr("rowferry.llm.suffix_dedup.MIN_CROWD", 3)
    monkeypatch.setattr("rowferry.llm.suffix_dedup.FREQUENT_ABOVE", 3)
    monkeypatch.setattr("rowferry.llm.suffix_dedup.RUN_SUFFIXES", 2)
    generator = TextGenerator(1)
    passage = generator.text(150)
    randrange = generator.random.randrange
    excerpts = [
        passage[randrange(500) :][: 380 + randrange(60)] for _ in range(150)
    ] + [passage[:700]] * 9
    docs = [
        (i, generator.text(randrange(90)) + excerpt + generator.text(randrange(90)))
        for i, excerpt in enumerate(excerpts)
    ]
    assert_rows(
        remove_repeated_substrings(corpus(spark, docs)),
        reference_window_dedup(docs, 400),
    )


def test_removes_passage_shared_by_all_documents_without_bucket_skew(
    spark, monkeypatch
):
    original_map_groups = suffix_dedup.map_groups
    max_bucket_sizes = []

    def spy_map_groups(buckets, *args):
        bucket_sizes_df = buckets.agg(
            expr("sum(size(flatten(places))) div 2 AS places")
        )
        max_bucket_sizes.extend(bucket_sizes_df.agg(F.max("places")).first())
        return original_map_groups(buckets, *args)

    monkeypatch.setattr(suffix_dedup, "map_groups", spy_map_groups)
    monkeypatch.setattr(suffix_dedup, "RUN_SUFFIXES", 100)
    generator = TextGenerator(3)
    passage = generator.text(200)
    docs = [(i, f"{i} {passage}") for i in range(3000)] + [
        (3000, f"<{passage[500:900]}>")
    ]
    assert_rows(
        remove_repeated_substrings(corpus(spark, docs)),
        reference_window_dedup(docs, 400),
    )
    assert 0 < max_bucket_sizes[0] <= suffix_dedup.MIN_CROWD


def test_dedup_matches_reference_on_edge_case_rows(spark):
    generator = TextGenerator(2, "ka lo mi ren tu vas po")
    a, b, c, d, long_text = (
        generator.text(size) for size in (200, 200, 200, 200, 200_000)
    )
    docs = [
        (1, None),
        (2, ""),
        (None, a),
        (None, a),
        (3, b[:399]),
        (3, b[:399]),
        (4, f"é{c[:398]}ü!"),
        (5, f"©{c[:398]}ö?"),
        (6, d[:250]),
        (7, d[250:500]),
        (8, d[:500]),
        (9, "z" * 400),
        (10, "y" * 401),
        (11, "abc" * 3000),
        (12, f"{long_text} {long_text[5000:5400]}"),
    ]
    assert_rows(
        remove_repeated_substrings(corpus(spark, docs)),
        reference_window_dedup(docs, 400),
    )


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_repeated_substrings(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_substrings(corpus(spark, []), length=5)
