"""Tests that run every job on tables containing only nulls."""

import pytest
from pyspark.sql.functions import lit

from rowferry.llm import jobs

EXPECTED_ROW_COUNTS = {
    jobs.detect_benchmark_leaks: 2,
    jobs.predict_document_languages: 2,
    jobs.count_document_tokens: 2,
    jobs.find_near_duplicates: 2,
    jobs.dedupe_document_lines: 2,
    jobs.source_mix: 0,
    jobs.dedupe_document_substrings: 2,
    jobs.assess_document_quality: 2,
    jobs.find_near_duplicate_passages: 0,
    jobs.classify_page_urls: 2,
}


@pytest.fixture(scope="module")
def only_nulls(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("only_nulls")
    for name in ("documents", "benchmark", "labels", "pages"):
        dtypes = jobs.read_table(spark, sample_dir, name).dtypes
        null_cols = (lit(None).cast(dtype).alias(column) for column, dtype in dtypes)
        spark.range(2, numPartitions=1).select(*null_cols).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_job_handles_all_null_rows(spark, only_nulls, job):
    assert len(job(spark, only_nulls).collect()) == EXPECTED_ROW_COUNTS[job]
