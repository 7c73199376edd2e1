"""Helpers for building small, synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowferry.frames import create_small_df

# Column names that operators use internally and that may also appear in a caller's input.
CLASHING_COLUMN_NAMES = (
    "row",
    "text_key",
    "text_no",
    "rank",
    "copies",
    "score",
    "size",
    "lines",
    "covered",
    "rate",
    "identity",
    "first_id",
    "class_id",
    "starts",
    "kept",
    "n_words",
    "a.b",
)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, lang[, source]]), adding columns with clashing names."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = create_small_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )
    extra_cols = (lit(name).alias(name) for name in CLASHING_COLUMN_NAMES)
    return docs.select(
        "*", F.length("text").cast("long").alias("n_chars"), *extra_cols
    ).coalesce(2)


class TextGenerator:
    """Seeded generator of random words built from syllables. A few words are very frequent."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ren tu vas po ile dor nu sha bé"
    ):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        lengths = self.random.choices((1, 2, 3, 4), (3, 2, 3, 2), k=count)
        return [
            "".join(self.random.choices(self._syllables, k=length))
            for length in lengths
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, every: int) -> str:
        """Replace every n-th word of the text with an out-of-vocabulary word."""
        words = text.split()
        for i in range(every - 1, len(words), every):
            words[i] = f"zz{self.random.randrange(10**6)}"
        return " ".join(words)
