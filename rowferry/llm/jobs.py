"""Jobs that run the corpus operators with production settings.

Each job takes a SparkSession and a data directory containing the `documents`, `benchmark`,
`labels` and `pages` tables, each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
)

from rowferry.llm import kneser_ney
from rowferry.llm.corpus import lookup
from rowferry.llm.decontamination import flag_contaminated
from rowferry.llm.jaccard_join import cluster_near_duplicates
from rowferry.llm.language_id import PieceModels, identify_languages, train_piece_models
from rowferry.llm.line_dedup import dedupe_lines
from rowferry.llm.mixing import mix_sources
from rowferry.llm.pieces import Vocabulary
from rowferry.llm.quality import assess_quality
from rowferry.llm.substring_dedup import shared_passages
from rowferry.llm.suffix_dedup import remove_repeated_substrings
from rowferry.llm.token_counts import count_tokens
from rowferry.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKEN_VOCABULARY = "byte_bpe_50k.tiktoken"

SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

# Page URL paths have the form /<language>/<doc_id>.
_URL_DOC_ID_PATTERN = r"://[^/?#]*/[^/?#]*/(\d+)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% of IDs as held out from language ID training. Null IDs never are."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_models(docs: DataFrame) -> PieceModels:
    """Train language identification models on all labelled documents outside the holdout set."""
    return train_piece_models(
        docs.filter(~is_held_out()), Vocabulary.from_ranks(LANGUAGE_VOCABULARY)
    )


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, which would inflate evaluation scores."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag held-out documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_models(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document for budgeting training runs."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, Vocabulary.from_ranks(TOKEN_VOCABULARY))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def dedupe_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of three or more lines, keeping the first occurrence."""
    return dedupe_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def dedupe_document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report what was removed and retained per document.

    `n_passage_words` counts words in repeated passages of over 50 words, whether removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_substrings(docs, length=400, passage_words=51).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_passage_words",
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality using count heuristics and perplexity under a corpus-trained model."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs, kneser_ney.train(docs))


def find_near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages of 50 words or more that a document shares with an earlier one."""
    return shared_passages(read_table(spark, data_dir, "documents"))


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using `SITE_RULES`, falling back to rules mined from the labels.

    For rule mining, a page counts as blocked if its document is labelled toxic or low quality.
    """
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    is_blocked = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    doc_id = (
        regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id")
    )
    doc_labels = lookup(labels.groupBy("doc_id").agg(is_blocked), "doc_id")
    return classify_urls(
        pages, SITE_RULES, mine_rules(doc_labels.join(pages.select("url", doc_id)))
    )
