"""Corpus-wide line deduplication using sliding windows.

Overlapping windows of consecutive lines are hashed. The first occurrence of each window is kept,
and every line covered by a later occurrence is removed. A common line is therefore kept unless its
neighbours are also duplicated. Only hashes are shuffled to find the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from rowferry.llm.corpus import pack_rows_with_keys, lookup, scratch_storage, text_key
from rowferry.workspace import materialise

# DuckDB SQL equivalent of `dedupe_lines` for documents with unique IDs.
DEDUPED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, line_no, list(content) OVER ahead AS contents, list(line_no) OVER ahead AS covers
    FROM filled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, covers FROM windows WHERE len(covers) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, line_no) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(covers) AS line_no, true AS gone FROM later
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

_PADDING = " \t\r"
_MAX_DOC_ID = (1 << 63) - 1
_POSITION_COLUMNS = ("rank", "text_key", "line_no")


def dedupe_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and `n_removed` per row.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are excluded from windows and always kept. Occurrences are ordered by doc_id (nulls
    last), text digest and position, so duplicates within a document are also removed. Rows with
    the same ID and text count as one document, but each gets an output row. Null text stays null
    and has no lines.
    """
    return _with_deduped_text(docs, window_size).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Replace `text` with the `dedupe_lines` result, dropping documents that become blank."""
    has_content = btrim("text", lit(_PADDING + "\n")) != ""
    deduped = _with_deduped_text(docs, window_size).filter(
        (col("n_removed") == 0) | has_content
    )
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _document_key() -> list[Column]:
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [rank.alias("rank"), text_key()]


def _with_deduped_text(docs: DataFrame, window_size: int) -> DataFrame:
    duplicate_lines = lookup(
        _find_duplicate_lines(docs, window_size), "rank", "text_key"
    )
    df = duplicate_lines.attach(pack_rows_with_keys(docs, *_document_key()))
    df = df.withColumn("lines", split("row.text", "\n"))
    retained_line_nos = array_except(
        sequence(lit(0), size("lines") - 1), col("covered")
    )
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return df.select(
        "row",
        when(col("covered").isNull(), col("row.text"))
        .otherwise(deduped_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("covered"), lit(0)).cast("long").alias("n_removed"),
    )


def _find_duplicate_lines(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the line numbers to remove from each document that has duplicates."""
    with scratch_storage(docs) as scratch:
        windows = scratch.table(_build_line_windows(docs, window_size))
        duplicate_digests = scratch.table(
            windows.groupBy("digest")
            .agg(
                count("*").alias("times"),
                F.min(struct(*_POSITION_COLUMNS)).alias("first"),
            )
            .filter("times > 1")
            .select(
                "digest",
                *(
                    col("first")[name].alias(f"first_{name}")
                    for name in _POSITION_COLUMNS
                ),
            )
        )
        first_position = struct(
            *(col(f"first_{name}").alias(name) for name in _POSITION_COLUMNS)
        )
        duplicates = (
            lookup(duplicate_digests, "digest")
            .join(windows)
            .filter(struct(*_POSITION_COLUMNS) != first_position)
        )
        duplicate_line_nos = array_distinct(flatten(collect_list("covers")))
        return materialise(
            duplicates.select("rank", "text_key", "covers")
            .distinct()
            .groupBy("rank", "text_key")
            .agg(duplicate_line_nos.alias("covered"))
        )


def _build_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's document key, first `line_no`, line numbers (`covers`) and `digest`."""

    def build_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"), btrim(line, lit(_PADDING)).alias("content")
        )

    def build_window(_: Column, offset: Column) -> Column:
        lines = F.slice("lines", offset + 1, window_size)
        digest = substring(unhex(sha2(array_join(lines["content"], "\n"), 256)), 1, 16)
        return struct(lines["line_no"].alias("covers"), digest.alias("digest"))

    lines = transform(split("text", "\n"), build_line_struct)
    non_blank_lines = F.filter(lines, lambda line: line["content"] != "").alias("lines")
    start_lines = F.slice(
        "lines", 1, greatest(array_size("lines") - window_size + 1, lit(0))
    )
    return (
        docs.select(*_document_key(), non_blank_lines)
        .select("rank", "text_key", inline(transform(start_lines, build_window)))
        .withColumn("line_no", col("covers")[0])
    )
