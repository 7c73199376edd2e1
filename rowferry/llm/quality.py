"""Quality filters: count-based rules for short or repetitive texts, then per-language perplexity.

Perplexity is normalised per term (a run of letters or digits). Characters between terms still
contribute to it, so markup and symbol noise score high even if they are common enough for the model
to have learned them. Perplexity far above the language's typical range indicates such noise,
gibberish or another language. Perplexity far below it indicates boilerplate.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    lit,
    percentile,
    when,
)

from rowferry.llm.arrays import window_hashes
from rowferry.llm.corpus import lookup, null_safe_key, text_bytes, text_key
from rowferry.llm.kneser_ney import NgramModel, log_likelihoods
from rowferry.llm.text import NUMBER, Texts
from rowferry.workspace import materialise

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# DuckDB SQL equivalent of the counts returned by `assess_quality`. Assumes unique document ids.
BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(three) = 3
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS in_repeats
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word_no FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(in_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def assess_quality(
    docs: DataFrame,
    model: NgramModel,
    lower_factor: float = 3.0,
    upper_factor: float = 3.0,
    fixed_bands: Mapping[str | None, tuple[float, float]] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, base counts, `base_failed`, `kept`, perplexity and band.

    Words are delimited by ASCII whitespace. The counts are `n_words`; `word_chars` (code points in
    words); `n_symbols`; `n_dup_lines` (non-blank lines that duplicate an earlier line); and
    `n_repeat_words` (words in a trigram that occurs more than once in the text). A text fails the
    base rules if it has too few words (including null and empty texts) or too many repeated words.

    Any other text is kept if its `log_perplexity`, rounded to three decimals, is between `band_low`
    and `band_high` inclusive. Unless `fixed_bands` overrides the language, the bounds are Tukey's
    fences over that language's texts that pass the base rules: `Q1 - lower_factor * IQR` and
    `Q3 + upper_factor * IQR`. Duplicate texts and rows count once towards the quartiles, and a null
    language forms its own group.
    """
    counts_schema = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "n_terms"))
    texts = docs.select("doc_id", "lang", text_key(), text_bytes())
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    log_perplexity = F.abs("log_likelihood") / greatest("n_terms", lit(1))
    scored = log_likelihoods(
        texts, model, also=(_compute_base_counts, counts_schema)
    ).select(
        "*",
        (
            (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words)
        ).alias("base_failed"),
        F.round(log_perplexity, 3).alias("log_perplexity"),
        null_safe_key("lang"),
    )
    bands = materialise(
        _compute_perplexity_bands(
            scored.where("NOT base_failed"),
            lower_factor,
            upper_factor,
            fixed_bands or {},
        )
    )
    is_kept = expr(
        "NOT base_failed AND log_perplexity BETWEEN band_low AND band_high"
    ).alias("kept")
    with_bands = lookup(bands, "lang_key").attach(scored)
    perplexity_columns = ("log_perplexity", "band_low", "band_high")
    return with_bands.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", is_kept, *perplexity_columns
    )


def _compute_perplexity_bands(
    scored: DataFrame, lower_factor: float, upper_factor: float, fixed_bands: Mapping
) -> DataFrame:
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]

    def resolve_bound(index: int, fence: Column) -> Column:
        overrides = (
            when(col("lang").eqNullSafe(lang), band[index])
            for lang, band in fixed_bands.items()
        )
        return coalesce(*overrides, fence)

    # Pre-aggregate so that exact quartiles need only a histogram of the rounded values per task.
    return (
        scored.groupBy("lang_key", "lang", "log_perplexity")
        .agg(count_distinct("text_key").alias("texts"))
        .groupBy("lang_key", "lang")
        .agg(
            percentile("log_perplexity", [0.25, 0.75], col("texts")).alias("quartiles")
        )
        .select(
            "lang_key",
            resolve_bound(0, q1 - lower_factor * (q3 - q1)).alias("band_low"),
            resolve_bound(1, q3 + upper_factor * (q3 - q1)).alias("band_high"),
        )
    )


def _compute_base_counts(texts: Texts) -> list[np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    is_duplicate_line = pd.Index(
        lines.hashes() + lines.owner.view(np.uint64)
    ).duplicated()

    starts = np.arange(len(words.owner))
    starts = starts[starts + REPEAT_WINDOW <= words.bounds[words.owner + 1]]
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW) + words.owner.view(
        np.uint64
    )
    repeat_starts = starts[pd.Index(ngram_hashes[starts]).duplicated(keep=False)]
    in_repeat = np.zeros(len(words.owner), bool)
    in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    utf8_texts = Texts(texts.decoded())
    return [
        words.counts,
        words.total(words.ends - words.starts)
        - count_per_text(texts.data >> 6 == 0b10),
        count_per_text(texts.translate(_IS_SYMBOL).view(bool)),
        lines.total(has_word & is_duplicate_line),
        words.total(in_repeat),
        utf8_texts.runs(utf8_texts.classes() >= NUMBER).counts,
    ]
