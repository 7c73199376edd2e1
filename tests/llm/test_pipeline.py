import corpus_pipeline
from rowferry.frames import create_small_df
from rowferry.workspace import materialise
from tests.llm.support import TextGenerator, corpus
from tests.support import collect_rows


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    text_gen = TextGenerator(1)
    footer = "\n".join(text_gen.words(3))
    item = text_gen.text(25)
    unique_text = text_gen.text(40)
    clean = [(i, text_gen.text(120), "xa", f"source{i % 3}") for i in range(100, 140)]
    rows = [
        (1, None),
        (2, "12 34"),
        (3, f"{text_gen.text(30)}\n{footer}"),
        (4, f"{unique_text}\n{footer}"),
        (5, footer),
        clean[1],
        (200, text_gen.edited(clean[0][1], every=100)),
        (6, f"{text_gen.text(50)} {item}"),
        (None, text_gen.text(60), None, None),
    ]
    benchmark_df = create_small_df(spark, [(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus(spark, clean + rows)
    expected_ids = [row[0] for row in collect_rows(docs)]
    expected_dtypes = docs.dtypes

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [(1, 2), (5,), (101, 200), (6,)], strict=True
    ):
        docs = materialise(stage(spark, docs, str(tmp_path)))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert (
            docs.dtypes == expected_dtypes
            and [row[0] for row in collect_rows(docs)] == expected_ids
        ), name
    assert collect_rows(docs.filter("doc_id = 4").select("text", "n_chars")) == [
        (unique_text, len(unique_text))
    ]
    mixed_rows = collect_rows(
        mix_stage(spark, docs, str(tmp_path)).drop("copy_no", "shuffle_key")
    )
    assert set() < set(mixed_rows) <= set(collect_rows(docs))


def test_empty_input_produces_empty_output(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_small_df(spark, [], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
