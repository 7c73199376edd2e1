"""Language identification using unigram models that marginalise over all segmentations.

Each language has its own distribution over the subword pieces of one fixed, public vocabulary. The
distributions are learned from word counts by expectation maximisation (EM). The forward algorithm
scores a text by summing over its segmentations. Words are lower-cased runs of letters and marks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowferry.llm.arrays import distinct
from rowferry.llm.corpus import (
    pack_rows_with_keys,
    lookup,
    scratch_storage,
    text_bytes,
    text_key,
)
from rowferry.llm.pieces import MAX_WORD_LENGTH, PrefixTrie, Vocabulary
from rowferry.llm.tasks import (
    Batches,
    map_texts,
    map_partitions,
    sum_over_texts,
    text_batches,
)
from rowferry.llm.text import LETTER, MARK, Spans, Texts
from rowferry.workspace import materialise

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Each distinct word is scored once per batch, so larger batches avoid more repeated work.
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class PieceModels:
    """Unigram log probabilities, with one row per language (sorted) and one column per piece."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probs: np.ndarray

    def log_likelihoods(self, words: Spans) -> np.ndarray:
        """Return the log-likelihood of each text's words, with one row per language."""
        unique_idx, inverse_idx = distinct(words.hashes())
        trie = PrefixTrie(
            Texts(_add_prefix_space(words.take(unique_idx))), self.vocabulary
        )
        totals = [
            words.total(trie.forward(row)[trie.terminals][inverse_idx])
            for row in self.log_probs
        ]
        return np.array(totals)

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its posterior under a uniform prior."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words, has_letter = _split_words(texts)
        log_likelihoods = self.log_likelihoods(words)
        predicted = np.array(self.languages, object)[log_likelihoods.argmax(axis=0)]
        posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
            axis=0
        )
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_piece_models(
    docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    smoothing: float = 1e-3,
) -> PieceModels:
    """Fit one model per non-null `lang` on all words in its documents.

    The corpus is read once, and EM iterates over its distinct words. Each model is mixed with a
    uniform distribution of weight `smoothing` to avoid zero probabilities. Duplicate rows are all
    counted, and languages with no words are skipped. Model size is the vocabulary size times the
    number of languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("lang", text_bytes())
    with scratch_storage(docs) as scratch:
        partial_counts = map_partitions(
            labelled, _count_words, "lang string, text binary, times long"
        )
        word_counts = scratch.table(
            partial_counts.groupBy("lang", "text").agg(F.sum("times").alias("times"))
        )
        lang_rows = word_counts.select("lang").distinct().head(MAX_LANGUAGES + 1)
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
        uniform = np.full(
            (len(lang_rows), vocabulary.size), -np.log(vocabulary.size), np.float32
        )
        models = PieceModels(vocabulary, sorted(row.lang for row in lang_rows), uniform)
        for _ in range(iterations if lang_rows else 0):
            models = _run_em_step(models, word_counts, smoothing)
        return models


def identify_languages(docs: DataFrame, models: PieceModels) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred` and posterior `score`.

    Predictions use only the text, untruncated, and need no shuffle. Texts that are null or have no
    letters get `und` with score 0, as do all texts if `models` has no languages. Ties are broken
    by language name in ascending order.
    """
    return _predict_languages(docs.select("doc_id", text_bytes()), models)


def filter_by_language_score(
    docs: DataFrame, models: PieceModels, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows whose `identify_languages` score exceeds `min_score`, unchanged.

    If `models` has no languages, only texts without letters are dropped.
    """
    if not models.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    with scratch_storage(docs):
        predictions = _predict_languages(docs.select(text_key(), text_bytes()), models)
        low_confidence = predictions.filter(col("score") <= min_score)
        rejected_keys = materialise(low_confidence.select("text_key").distinct())
    return (
        lookup(rejected_keys, "text_key")
        .others(pack_rows_with_keys(docs, text_key()))
        .select("row.*")
    )


def _predict_languages(texts: DataFrame, models: PieceModels) -> DataFrame:
    schema = "lang_pred string, score double"
    return map_texts(texts, models.predict, schema, batch_bytes=_BATCH_BYTES)


def _split_words(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the lower-cased word spans and a mask of the texts that contain a letter."""
    lower = texts.lower()
    classes = lower.classes()
    return (
        lower.runs(classes >= MARK).cut(MAX_WORD_LENGTH),
        lower.runs(classes == LETTER).counts > 0,
    )


def _add_prefix_space(words: pa.Array) -> pa.Array:
    """Prepend a space to each word to match how byte-level vocabularies encode running text."""
    return pc.binary_replace_slice(words, 0, 0, b" ")


def _count_words(batches: Batches):
    for batch in text_batches(batches, _BATCH_BYTES):
        words, _ = _split_words(Texts(batch["text"]))
        language_ids = (
            batch["lang"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        unique_idx, inverse_idx = distinct(words.hashes() + language_ids[words.owner])
        languages = batch["lang"].take(words.owner[unique_idx])
        yield languages, _add_prefix_space(words.take(unique_idx)), np.bincount(
            inverse_idx
        )


def _run_em_step(
    models: PieceModels, word_counts: DataFrame, smoothing: float
) -> PieceModels:
    """Run one iteration of expectation maximisation."""

    def add_expected_counts(expected_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in batch["lang"].unique().to_pylist():
            lang_batch = batch.filter(pc.field("lang") == language)
            lang_idx = models.languages.index(language)
            trie = PrefixTrie(Texts(lang_batch["text"]), models.vocabulary)
            expected_counts[lang_idx] += trie.expected_uses(
                models.log_probs[lang_idx], lang_batch["times"].to_numpy()
            )

    expected_counts = sum_over_texts(
        word_counts, add_expected_counts, models.log_probs.shape
    )
    probs = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    smoothed = (1 - smoothing) * probs + smoothing / models.vocabulary.size
    return PieceModels(
        models.vocabulary, models.languages, np.log(smoothed).astype(np.float32)
    )
