import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowferry.llm.jobs import predict_document_languages, read_table
from rowferry.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_piece_models,
)
from tests.llm.support import TextGenerator, corpus
from tests.support import assert_rows, get_physical_plan, collect_rows

SYLLABLES = {"xa": "ka lo mi ren tu", "xb": "sch ung ei ber öt", "xc": "жи ло ст ов на"}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, TextGenerator(1, syllables).text(600), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [
        (None, None, "xa"),
        (2, "unlabelled words", None),
        (3, "1 2 3", "wordless"),
    ]
    return corpus(spark, rows + edge_cases)


@pytest.fixture(scope="module")
def models(training, vocabulary):
    return train_piece_models(training, vocabulary)


def test_identifies_language_of_unseen_texts_using_all_words(spark, models):
    texts = {
        lang: TextGenerator(2, syllables).text(12)
        for lang, syllables in SYLLABLES.items()
    }
    mostly_xb_text = texts["xa"] + " " + TextGenerator(3, SYLLABLES["xb"]).text(200_000)
    cases = [*texts.items(), ("xb", mostly_xb_text), ("xc", texts["xc"].upper())]
    cases.append(("xa", "ka" * 9999))
    docs = corpus(spark, [(i, text, "misleading") for i, (_, text) in enumerate(cases)])
    predictions_df = identify_languages(docs, models)
    assert models.languages == sorted(
        SYLLABLES
    ) and "Exchange" not in get_physical_plan(predictions_df)
    assert [row[1] for row in collect_rows(predictions_df)] == [
        lang for lang, _ in cases
    ]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, models):
    letterless_rows = [(1, None), (2, ""), (None, " 12 ?! 😀"), (4, "\u0301")]
    docs = corpus(spark, [*letterless_rows, (5, "kalo mi"), (5, "kalo mi")])
    undetermined_df = identify_languages(docs, models).filter("lang_pred = 'und'")
    assert_rows(
        undetermined_df, [(doc_id, "und", 0.0) for doc_id, _ in letterless_rows]
    )
    assert_rows(
        filter_by_language_score(docs, models), collect_rows(docs.filter("doc_id = 5"))
    )


def test_tie_resolves_to_first_language_with_half_probability(spark, vocabulary):
    docs = corpus(spark, [(1, "same words", "xb"), (2, "same words", "xa")])
    predictions_df = identify_languages(
        docs, train_piece_models(docs, vocabulary, iterations=1)
    )
    assert_rows(predictions_df, [(1, "xa", 0.5), (2, "xa", 0.5)])


def test_empty_training_and_input_tables(spark, vocabulary, models):
    untrained = train_piece_models(corpus(spark, []), vocabulary)
    assert_rows(
        identify_languages(corpus(spark, [(1, "word")]), untrained), [(1, "und", 0.0)]
    )
    assert (
        filter_by_language_score(
            corpus(spark, [(1, "word"), (2, "3")]), untrained
        ).count()
        == 1
    )
    assert identify_languages(corpus(spark, []), models).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = (
        predict_document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), expr("avg(int(lang = lang_pred))")
    ).first()
    assert 200 < count < 300 and accuracy > 0.97
