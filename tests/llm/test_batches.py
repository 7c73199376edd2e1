"""Tests of per-batch operations against pure-Python reference implementations."""

import math
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from rowferry.llm.arrays import GOLDEN_GAMMA, find_minimizers, mix64, window_hashes
from rowferry.llm.pieces import PrefixTrie, Vocabulary
from rowferry.llm.suffix_runs import front_code, front_decode, merge_runs
from rowferry.llm.text import Texts
from rowferry.llm.token_counts import pretokenize

GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

thorough_settings = settings(max_examples=300)
edge_case_texts = st.lists(
    st.text("ab'strelvd1 \t\n\r\x00\x1c\x85\xa0\u2003é\u0301漢😀.", max_size=40)
)
short_words = st.lists(st.integers(0, 3), max_size=25)


def make_texts(strings) -> Texts:
    return Texts(pa.array(["sliced off", *strings])[1:])


def spans_to_strings(spans) -> list[list[str]]:
    pieces = [
        piece.decode() for piece in spans.take(np.arange(len(spans.starts))).to_pylist()
    ]
    return [pieces[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@thorough_settings
@given(edge_case_texts)
def test_words_split_on_whitespace_and_hashes_match_iff_equal(strings):
    words = make_texts(strings * 2).words()
    assert spans_to_strings(words) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in strings * 2
    ]
    all_words = sum(spans_to_strings(words), [])
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@thorough_settings
@given(edge_case_texts)
def test_pretokenize_matches_gpt2_pattern(strings):
    assert spans_to_strings(pretokenize(make_texts(strings))) == [
        regex.findall(GPT2_PATTERN, s) for s in strings
    ]


def test_invalid_utf8_bytes_are_replaced():
    # The input is deliberately malformed.
    assert spans_to_strings(Texts(pa.array([b"A\xff \xc3"])).lower().words()) == [
        ["a\ufffd", "\ufffd"]
    ]


@thorough_settings
@given(short_words)
def test_window_hashes_match_iff_windows_are_equal(values):
    hashes = window_hashes(
        mix64(np.array(values, np.uint64) + GOLDEN_GAMMA), 3
    ).tolist()
    windows = [tuple(values[i : i + 3]) for i in range(len(values))]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@thorough_settings
@given(st.lists(short_words, max_size=4), st.integers(1, 6))
def test_find_minimizers_selects_minimum_hash_per_window(sequences, num_candidates):
    values = np.array(sum(sequences, []), np.uint64)
    window_size = num_candidates + 2
    bounds = np.cumsum([0, *map(len, sequences)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("rowferry.llm.arrays._WINDOWS_AT_ONCE", 7)
        runs = zip(*find_minimizers(values, bounds, window_size, num_candidates))
    actual = [
        (seq_idx, i, min_pos)
        for seq_idx, first, last, min_pos in runs
        for i in range(first, last + 1)
    ]
    assert actual == [
        (seq_idx, i, i + np.argmin(values[i : i + num_candidates] * GOLDEN_GAMMA))
        for seq_idx in range(len(sequences))
        for i in range(bounds[seq_idx], bounds[seq_idx + 1] - window_size + 1)
    ]


@given(st.lists(st.text("abc", min_size=1, max_size=7), max_size=12))
@settings(max_examples=60)
def test_trie_matches_brute_force_segmentation(words):
    pieces = ["a", "b", "c", "ab", "ba", "abc", "bcab", "cc"]
    vocabulary = Vocabulary(piece.encode() for piece in pieces)
    log_probs = -np.random.default_rng(1).uniform(1, 9, vocabulary.size)

    def list_segmentations(word):
        prefix_ids = [i for i, piece in enumerate(pieces) if word.startswith(piece)]
        paths = [
            [i, *rest]
            for i in prefix_ids
            for rest in list_segmentations(word[len(pieces[i]) :])
        ]
        return paths or [[]]

    trie = PrefixTrie(make_texts(words), vocabulary)
    expected_counts = np.zeros(vocabulary.size)
    assert trie.size == 1 + len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )
    for word, node in zip(words, trie.terminals):
        probs = [math.exp(log_probs[path].sum()) for path in list_segmentations(word)]
        assert trie.forward(log_probs)[node] == pytest.approx(math.log(sum(probs)))
        assert trie.least_costs(-log_probs)[node] == pytest.approx(
            -math.log(max(probs))
        )
        for path, prob in zip(list_segmentations(word), probs):
            np.add.at(expected_counts, path, 2 * prob / sum(probs))
    assert trie.expected_uses(log_probs, np.full(len(words), 2)) == pytest.approx(
        expected_counts
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode)), min_size=1, max_size=7
    )
)
def test_merge_runs_returns_sorted_keys_with_common_prefix_lengths(runs):
    decoded_runs = [front_decode(*front_code(run), run) for run in map(sorted, runs)]
    sorted_keys = sorted(sum(runs, []))
    prefix_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_keys], sorted_keys)
    ]
    assert list(merge_runs(decoded_runs)) == list(
        zip(sorted_keys, prefix_lengths, sorted_keys)
    )


def test_merge_runs_skips_known_common_prefixes(monkeypatch):
    runs = [[b"x" * 100 + bytes([i]) for i in range(run, 200, 4)] for run in range(4)]
    decoded_runs = [front_decode(*front_code(run), run) for run in runs]
    skipped_lengths = []

    def spy_common_prefix(a, b, known):
        skipped_lengths.append(known)
        return len(commonprefix([a, b]))

    monkeypatch.setattr("rowferry.llm.suffix_runs.common_prefix", spy_common_prefix)
    assert len(list(merge_runs(decoded_runs))) == 200
    assert set(skipped_lengths[len(runs) - 1 :]) == {100}
