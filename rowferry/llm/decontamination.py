"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Read the corpus once and encode it as term IDs from the benchmark vocabulary.
2. Split documents and items into overlapping TF-IDF passages. Compute a latent space with a
   randomised SVD over all passages, giving the corpus and the benchmark equal total weight.
3. Retrieve candidates by cosine similarity between corpus and item passages in that space. Short
   quotes contribute too little to a passage's score, so they are retrieved by exact n-gram lookup.
4. Verify each candidate by word-level longest common subsequence (LCS) and check for the answer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from rowferry.frames import create_small_df, union_all
from rowferry.llm.arrays import lengths_to_offsets, ragged_indices, range_hashes
from rowferry.llm.corpus import (
    pack_rows_with_keys,
    lookup,
    scratch_storage,
    text_bytes,
    text_key,
)
from rowferry.llm.latent import BATCH_BYTES, Passages, compute_latent_basis
from rowferry.llm.tasks import (
    Batches,
    rows_to_columns,
    map_texts,
    map_partitions,
    sum_over_texts,
    text_batches,
)
from rowferry.llm.text import NUMBER, Spans, Texts
from rowferry.workspace import materialise

# Benchmark items are processed in blocks of roughly this size to limit per-task memory.
BLOCK_BYTES = 1 << 18

_LEAK_SCHEMA = "text_key binary, item_id long, lcs_share double, answer_found boolean"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Retrieval settings and match thresholds for benchmark leak detection.

    Words are lower-cased alphanumeric sequences. A passage is a candidate if its latent cosine
    similarity to an item passage is at least `min_cosine` times that of a verbatim copy.
    A candidate is a leak if its LCS covers at least `min_lcs` of the item's words, or
    `min_lcs_with_answer` of the item's words and `min_answer` of the answer's. An exact match of
    `min_quote_words` consecutive words is a leak regardless of cosine similarity. Long items are
    evaluated on excerpts of `excerpt_words` words. Terms that occur in more than `stop_share` of
    the passages are treated as stop words, unless an item has few other terms.
    """

    passage_words: int = 32
    rank: int = 128
    stop_share: float = 0.02
    min_cosine: float = 0.3
    min_item_words: int = 5
    excerpt_words: int = 64
    min_lcs: float = 0.7
    min_lcs_with_answer: float = 0.5
    min_answer: float = 0.8
    min_quote_words: int = 13


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the match count `n_items` and the best match per row.

    The best match's `item_id`, `lcs_share` and `answer_found` are null for clean rows. Null and
    empty texts are always clean. Ties are broken by the lowest item ID. See `find_leaks`.
    """
    match_struct = struct("item_id", "lcs_share", "answer_found")
    leaks_per_text = materialise(
        find_leaks(docs, benchmark, config)
        .groupBy("text_key")
        .agg(
            count("*").alias("n_items"),
            min_by(match_struct, struct(-col("lcs_share"), "item_id")).alias("closest"),
        )
        .select("text_key", "n_items", "closest.*")
    )
    joined = lookup(leaks_per_text, "text_key").attach(
        docs.select("doc_id", text_key())
    )
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        "lcs_share",
        "answer_found",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_leaks` and return the rest unchanged."""
    leak_keys = find_leaks(docs, benchmark, config).select("text_key").distinct()
    return (
        lookup(leak_keys, "text_key")
        .others(pack_rows_with_keys(docs, text_key()))
        .select("row.*")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per (`text_key`, `item_id`) match, with `lcs_share` and `answer_found`.

    `benchmark` needs an integer `item_id`, a `text` and optionally an `answer`. A missing answer
    defaults to the last quarter of the text. Null items and items with fewer than `min_item_words`
    words are too short to indicate a leak and are ignored. Duplicate items count once.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    answer = coalesce(answer.cast("string"), lit("")).cast("binary").alias("answer")
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes(), answer
    ).distinct()
    (total_bytes,) = items.agg(F.sum(length("text") + length("answer"))).first()
    n_blocks = math.ceil((total_bytes or 0) / BLOCK_BYTES)
    leak_dfs = [create_small_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for block in range(n_blocks):
        rows = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
        sorted_rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
        if (block_items := _BenchmarkBlock(sorted_rows, config)).ids:
            leak_dfs.append(_search_block(docs, block_items, config))
    max_aggs = (F.max(name).alias(name) for name in ("lcs_share", "answer_found"))
    return union_all(leak_dfs).groupBy("text_key", "item_id").agg(*max_aggs)


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for pos, term in enumerate(pattern):
        position_masks[term] = position_masks.get(term, 0) | 1 << pos
    unmatched = full_mask = (1 << len(pattern)) - 1
    for term in filter(position_masks.__contains__, text):
        matches = unmatched & position_masks[term]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(pattern) - unmatched.bit_count()


def has_common_ngram(pattern: Sequence[int], text: Sequence[int], n: int) -> bool:
    """Return whether `pattern` and `text` share `n` consecutive terms."""

    def iter_ngrams(terms: Sequence[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(terms[offset:] for offset in range(n)), strict=False)

    return not set(iter_ngrams(pattern)).isdisjoint(iter_ngrams(text))


def _split_words(texts: Texts) -> Spans:
    lowercased = texts.lower()
    return lowercased.runs(lowercased.classes() >= NUMBER)


def _hash_known_ngrams(
    terms: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start offset of each n-gram with only in-vocabulary terms."""
    oov_cumsum = lengths_to_offsets(terms == 0)
    starts = np.flatnonzero(oov_cumsum[n:] == oov_cumsum[:-n])
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = starts + n <= bounds[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    return (
        range_hashes(terms.astype(np.uint64), starts, starts + n),
        text_idx,
        starts - bounds[text_idx],
    )


class _BenchmarkBlock:
    """A block of benchmark items and their vocabulary. Term IDs start at 1."""

    def __init__(self, rows: pa.Table, config: LeakSearchConfig):
        self._search = config
        word_counts = _split_words(Texts(rows["text"].combine_chunks())).counts
        rows = rows.filter(word_counts >= config.min_item_words)
        self.ids = rows["item_id"].to_pylist()
        texts, answers = (
            _split_words(Texts(rows[name].combine_chunks()))
            for name in ("text", "answer")
        )
        self._vocabulary = pd.Index(np.union1d(texts.hashes(), answers.hashes()))
        self.size = len(self._vocabulary) + 1
        self._type = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        self._terms = self._numbers(texts)
        self._bounds = texts.bounds
        self._texts = [
            terms.tolist() for terms in np.split(self._terms, texts.bounds[1:-1])
        ]
        answer_terms = np.split(self._numbers(answers), answers.bounds[1:-1])
        self._answers = [
            answer.tolist() or text[-max(len(text) // 4, config.min_item_words) :]
            for text, answer in zip(self._texts, answer_terms, strict=True)
        ]
        hashes, item_idx, starts = _hash_known_ngrams(
            self._terms, self._bounds, config.min_quote_words
        )
        _, unique_idx = np.unique(
            np.rec.fromarrays([hashes, item_idx]), return_index=True
        )
        self._quotes = hashes[unique_idx], item_idx[unique_idx], starts[unique_idx]

    def encode(self, texts: Texts) -> list[pa.Array]:
        """Encode each text as packed term IDs, using 0 for out-of-vocabulary words."""
        words = _split_words(texts)
        buffers = map(
            pa.py_buffer, (words.bounds * self._type.itemsize, self._numbers(words))
        )
        return [pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers])]

    def decode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated term IDs of an encoded batch and the text boundary offsets."""
        packed = Texts(batch["text"])
        return packed.data.view(self._type), packed.bounds // self._type.itemsize

    def passages(
        self, weights: np.ndarray, batch: pa.RecordBatch | None = None
    ) -> Passages:
        """Build passages from an encoded batch, or from the benchmark items if `batch` is None."""
        terms, bounds = (
            (self._terms, self._bounds) if batch is None else self.decode(batch)
        )
        return Passages(terms, bounds, self._search.passage_words, weights)

    def excerpt_starts(self, passages: Passages) -> np.ndarray:
        """Return the start offset of the excerpt around each benchmark item passage."""
        excerpt_words = self._search.excerpt_words
        item_lengths = np.diff(self._bounds)[passages.owner]
        centred_starts = (
            passages.start - (excerpt_words - self._search.passage_words) // 2
        )
        return np.clip(centred_starts, 0, np.maximum(item_lengths - excerpt_words, 0))

    def quoted(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Find exact n-gram matches with the benchmark items.

        Returns one column per match: text index, item index, and the excerpt's start offsets in
        the item and in the text.
        """
        excerpt_words = self._search.excerpt_words
        n = self._search.min_quote_words
        item_hashes, item_idx, item_pos = self._quotes
        text_hashes, text_idx, text_pos = _hash_known_ngrams(terms, bounds, n)
        first = np.searchsorted(item_hashes, text_hashes)
        hits, offsets = ragged_indices(
            np.searchsorted(item_hashes, text_hashes, side="right") - first
        )
        item_idx = item_idx[first[hits] + offsets]
        item_pos = item_pos[first[hits] + offsets]
        max_starts = np.maximum(np.diff(self._bounds)[item_idx] - excerpt_words, 0)
        starts = np.clip(item_pos - (excerpt_words - n) // 2, 0, max_starts)
        return np.unique(
            np.stack(
                [text_idx[hits], item_idx, starts, text_pos[hits] - item_pos + starts]
            ),
            axis=1,
        )

    def check(
        self, item_idx: int, item_pos: int, text: np.ndarray, text_pos: int
    ) -> tuple[float, bool] | None:
        """Return (lcs_share, answer_found) if the excerpt matches near word `text_pos`, else None."""
        config = self._search
        answer = self._answers[item_idx]
        excerpt = self._texts[item_idx][item_pos : item_pos + config.excerpt_words]
        margin = config.passage_words + len(excerpt) // 4
        start = max(text_pos - margin, 0)
        end = text_pos + len(excerpt) + margin
        window = text[start:end].tolist()
        n = config.min_quote_words
        lcs_len = lcs_length(excerpt, window)
        lcs_share = lcs_len / len(excerpt)
        is_leak = lcs_share >= config.min_lcs or (
            lcs_len >= n and has_common_ngram(excerpt, window, n)
        )
        if not is_leak and lcs_share < config.min_lcs_with_answer:
            return None
        answer_window = text[start : end + len(answer)].tolist()
        has_answer = lcs_length(answer, answer_window) >= config.min_answer * len(
            answer
        )
        return (lcs_share, has_answer) if is_leak or has_answer else None

    def _numbers(self, words: Spans) -> np.ndarray:
        return (self._vocabulary.get_indexer(words.hashes()) + 1).astype(self._type)


def _search_block(
    docs: DataFrame, items: _BenchmarkBlock, config: LeakSearchConfig
) -> DataFrame:
    with scratch_storage(docs) as scratch:
        texts = docs.select(text_key(), text_bytes())
        corpus = scratch.table(map_texts(texts, items.encode, "text binary"))
        weights, n_corpus_passages = _compute_idf_weights(corpus, items, config)
        queries = items.passages(weights)
        corpus_weight = len(queries) / max(n_corpus_passages, len(queries))
        build_passages = partial(items.passages, weights)
        basis = compute_latent_basis(
            corpus, build_passages, corpus_weight, queries, weights, config.rank
        )
        term_vectors = (weights[:, None] * basis).astype(np.float32)
        retrieve = partial(
            _retrieve_candidates, items, weights, term_vectors, config.min_cosine
        )
        return materialise(map_partitions(corpus, retrieve, _LEAK_SCHEMA))


def _compute_idf_weights(
    corpus: DataFrame, items: _BenchmarkBlock, config: LeakSearchConfig
) -> tuple[np.ndarray, float]:
    """Return each term's passage-level IDF weight (0 for stop words) and the passage count."""
    unit_weights = np.ones(items.size, np.float32)

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = items.passages(unit_weights, batch)
        counts += np.bincount(passages.entries()[1], minlength=items.size)
        counts[0] += len(passages)

    counts = sum_over_texts(corpus, accumulate_counts, (items.size,), 4 * BATCH_BYTES)
    weights = 1 + np.log((1 + counts[0]) / (1 + counts))
    weights[0] = np.median(weights[1:])

    # Always keep the rarer half of each item passage's terms so widely leaked items stay searchable.
    rows, terms = items.passages(unit_weights).entries()
    frequency_rank = (
        pd.Series(counts[terms]).groupby(rows).rank(method="min").to_numpy()
    )
    is_searchable = counts <= config.stop_share * counts[0]
    is_searchable[[0, *terms[2 * (frequency_rank - 1) < np.bincount(rows)[rows]]]] = (
        True
    )
    return (weights * is_searchable).astype(np.float32), counts[0]


def _retrieve_candidates(
    items: _BenchmarkBlock,
    weights: np.ndarray,
    by_term: np.ndarray,
    min_cosine: float,
    batches: Batches,
) -> Iterator[list]:
    queries = items.passages(weights)
    latent = queries.sums(by_term) / queries.norms[:, None]
    # The projection is lossy, so rescale each query to restore a self-similarity of 1.
    query_vectors = (
        latent / np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-9)
    ).T
    excerpt_starts = items.excerpt_starts(queries)
    for batch in text_batches(batches, BATCH_BYTES):
        passages = items.passages(weights, batch)
        # If a passage fully contains a shorter query, their cosine is the ratio of their norms.
        scores = passages.sums(by_term) @ query_vectors
        min_scores = min_cosine * np.minimum(passages.norms, queries.norms.min())
        passage_idx = np.flatnonzero(scores.max(axis=1) >= min_scores)
        thresholds = min_cosine * np.minimum(
            passages.norms[passage_idx, None], queries.norms
        )
        rows, query_idx = np.nonzero(scores[passage_idx] >= thresholds)
        text_pos = (
            passages.start[passage_idx[rows]]
            - queries.start[query_idx]
            + excerpt_starts[query_idx]
        )
        text_indices = passages.owner[passage_idx[rows]]
        candidates = np.stack(
            [
                text_indices,
                queries.owner[query_idx],
                excerpt_starts[query_idx],
                text_pos,
            ]
        )

        terms, bounds = items.decode(batch)
        candidates = np.hstack([candidates, items.quoted(terms, bounds)])
        leaks = {
            (batch["text_key"][text_idx].as_py(), items.ids[item_idx], *leak)
            for text_idx, item_idx, item_pos, text_pos in candidates.T.tolist()
            if (
                leak := items.check(
                    item_idx,
                    item_pos,
                    terms[bounds[text_idx] : bounds[text_idx + 1]],
                    text_pos,
                )
            )
        }
        if leaks:
            yield rows_to_columns(sorted(leaks, key=repr), 4)
