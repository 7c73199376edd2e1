"""Count tokens with a unigram tokenizer, evaluating each shared pre-token prefix only once.

The distinct pre-tokens of a batch are inserted into a trie. A single forward pass computes the
score and length of the best segmentation of each node's prefix, so counts can be read from the
terminal nodes without materialising any token sequences.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from rowferry.llm.arrays import distinct
from rowferry.llm.corpus import text_bytes
from rowferry.llm.pieces import MAX_WORD_LENGTH, PrefixTrie, Vocabulary
from rowferry.llm.tasks import map_texts
from rowferry.llm.text import MARK, OTHER, SPACE, Spans, Texts

# Contraction suffixes that byte-level pre-tokenizers split off, including the apostrophe.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_UNITS_PER_NAT = 1_000_000
_BATCH_BYTES = 4 << 20


def zipf_log_probs(vocabulary: Vocabulary) -> np.ndarray:
    """Return Zipf (1 / rank) unigram log probabilities for a ranked vocabulary without scores."""
    weights = 1 / np.arange(1, vocabulary.size + 1)
    return np.log(weights / weights.sum())


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_pretokens`, `n_tokens` and total token `log_prob`.

    Each pre-token uses its most likely segmentation under `log_probs` (default: `zipf_log_probs`),
    with ties broken by fewest tokens. Null or empty texts yield zeros. Each text is processed whole
    in its input partition, so there is no shuffle.
    """
    log_probs = zipf_log_probs(vocabulary) if log_probs is None else log_probs
    # Pack the token count into the low digits of the cost so that minimising it also breaks ties.
    costs = (
        np.rint(-log_probs * _UNITS_PER_NAT).astype(np.int64) * (MAX_WORD_LENGTH + 1)
        + 1
    )
    return map_texts(
        docs.select("doc_id", text_bytes()),
        partial(_count_batch_tokens, vocabulary, costs),
        "n_pretokens long, n_tokens long, log_prob double",
        batch_bytes=_BATCH_BYTES,
    )


def pretokenize(texts: Texts) -> Spans:
    """Split texts into pre-tokens, matching the behaviour of the GPT-2 regex.

    A pre-token is a contraction, a run of whitespace, or a run of letters, of digits or of other
    symbols with an optional leading space.
    """
    texts = Texts(texts.decoded())
    data, classes = texts.data, texts.classes()
    classes[classes == MARK] = OTHER
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[texts.bounds] = False

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it
    # becomes the prefix of the next pre-token.
    space_idx = np.flatnonzero(is_boundary[1:] & (classes == SPACE))
    is_boundary[space_idx[data[space_idx] == ord(" ")] + 1] = False
    while (is_continuation := data[space_idx] >> 6 == 0b10).any():
        space_idx = space_idx - is_continuation
    is_boundary[space_idx] = True
    is_boundary[texts.bounds] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining_bytes = (
        texts.bounds[np.searchsorted(texts.bounds, apostrophes, side="right")]
        - apostrophes
    )
    for suffix in CONTRACTIONS:
        lookahead = texts.octets[apostrophes] & ((1 << 8 * len(suffix)) - 1)
        matches = apostrophes[
            (lookahead == int.from_bytes(suffix, "little"))
            & (remaining_bytes >= len(suffix))
        ]
        is_boundary[matches + 1], is_boundary[matches + len(suffix)] = False, True

    boundaries = np.flatnonzero(is_boundary)
    return Spans(texts, boundaries[:-1], boundaries[1:])


def _count_batch_tokens(
    vocabulary: Vocabulary, costs: np.ndarray, texts: Texts
) -> list[np.ndarray]:
    pretokens = pretokenize(texts)
    spans = pretokens.cut(MAX_WORD_LENGTH)
    unique_idx, inverse_idx = distinct(spans.hashes())
    trie = PrefixTrie(Texts(spans.take(unique_idx)), vocabulary)
    scaled_costs, n_tokens = np.divmod(
        trie.least_costs(costs)[trie.terminals], MAX_WORD_LENGTH + 1
    )
    log_probs = spans.total(-scaled_costs[inverse_idx]) / _UNITS_PER_NAT
    return [pretokens.counts, spans.total(n_tokens[inverse_idx]), log_probs]
