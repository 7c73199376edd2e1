import base64
import os
from pathlib import Path

import numpy as np
import pytest
import regex

from rowferry.llm.jobs import TOKEN_VOCABULARY
from rowferry.llm.pieces import MAX_WORD_LENGTH, Vocabulary
from rowferry.llm.token_counts import count_tokens, zipf_log_probs
from tests.llm.support import TextGenerator, corpus
from tests.llm.test_batches import GPT2_PATTERN
from tests.support import assert_rows, get_physical_plan, collect_rows


def best_segmentation(word: bytes, scores: dict[bytes, float]) -> tuple[float, int]:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        starts = (i for i in range(max(0, end - 128), end) if word[i:end] in scores)
        best.append(
            min((best[i][0] - scores[word[i:end]], best[i][1] + 1) for i in starts)
        )
    return best[-1]


def test_token_counts_match_reference_viterbi_per_pretoken(spark):
    vocabulary = Vocabulary.from_ranks(TOKEN_VOCABULARY)
    log_probs = zipf_log_probs(vocabulary)
    ranks = map(str.split, Path(os.environ["TOKENIZER_DIR"], TOKEN_VOCABULARY).open())
    scores = {base64.b64decode(piece): log_probs[int(rank)] for piece, rank in ranks}
    edge_cases = [
        None,
        "",
        " ",
        "It's 2024,\r\n\n  they'll  say: 漢字 😀😀\x00",
        "x" * 1500,
    ]
    texts = [*edge_cases, edge_cases[3], TextGenerator(1).text(8000)]

    counts_df = count_tokens(corpus(spark, enumerate(texts)), vocabulary)
    assert "Exchange" not in get_physical_plan(counts_df)
    for text, (_, n_pretokens, n_tokens, log_prob) in zip(
        texts, collect_rows(counts_df), strict=True
    ):
        words = [word.encode() for word in regex.findall(GPT2_PATTERN, text or "")]
        chunks = (
            w[i : i + MAX_WORD_LENGTH]
            for w in words
            for i in range(0, len(w), MAX_WORD_LENGTH)
        )
        segmentations = [best_segmentation(chunk, scores) for chunk in chunks]
        assert (n_pretokens, n_tokens) == (
            len(words),
            sum(count for _, count in segmentations),
        )
        assert log_prob == pytest.approx(-sum(cost for cost, _ in segmentations))


def test_tie_break_prefers_fewer_tokens(spark):
    vocabulary = Vocabulary([b"ab"])
    log_probs = np.array([-2.0] + [-1.0] * 256)
    docs_df = corpus(spark, [(None, "abab"), (None, "abab")])
    assert_rows(count_tokens(docs_df, vocabulary, log_probs), [(None, 1, 2, -4.0)] * 2)
    assert count_tokens(corpus(spark, []), vocabulary).isEmpty()
