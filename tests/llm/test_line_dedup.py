import random
from pathlib import Path

from rowferry.llm.jobs import dedupe_document_lines
from rowferry.llm.line_dedup import (
    DEDUPED_LINES_SQL,
    dedupe_lines,
    remove_repeated_lines,
)
from tests.llm.support import corpus
from tests.support import assert_rows, connect_duckdb


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(Path(sample_dir)).execute(DEDUPED_LINES_SQL).fetchall()
    assert sum(row[-1] for row in expected) > 100
    assert_rows(dedupe_document_lines(spark, sample_dir), expected)


def test_random_lines_match_single_pass_reference(spark, without_broadcasts):
    choices = random.Random(1).choices
    texts = [
        choices(["a", "b", " c\r", "c", "", "d"], k=k) for k in [*range(1, 40), 30_000]
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        nonempty_indices, removed_indices = [
            i for i, line in enumerate(lines) if line
        ], set()
        for window in zip(nonempty_indices, nonempty_indices[1:], nonempty_indices[2:]):
            content = tuple(lines[i].strip() for i in window)
            removed_indices.update(window if content in seen else ())
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append((doc_id, deduped_text, len(lines), len(removed_indices)))
    assert_rows(dedupe_lines(corpus(spark, enumerate(map("\n".join, texts)))), expected)


def test_edge_case_rows(spark):
    first_doc = (2, "a\nb\nc")
    docs = corpus(
        spark,
        [
            (None, "a\nb\nc\nd"),
            first_doc,
            first_doc,
            (3, "a\n\nb\nc"),
            (4, None),
            (5, ""),
        ],
    )
    assert_rows(
        dedupe_lines(docs),
        [
            (None, "d", 4, 3),
            *[(*first_doc, 3, 0)] * 2,
            (3, "", 4, 3),
            (4, None, 0, 0),
            (5, "", 1, 0),
        ],
    )
    deduped_df = remove_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(None, "d"), first_doc, first_doc, (4, None), (5, "")],
    )


def test_empty_table(spark):
    assert dedupe_lines(corpus(spark, [])).isEmpty()
