"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.jaccard_join import drop_near_duplicates
from rowferry.llm.jobs import train_language_models, read_table
from rowferry.llm.language_id import filter_by_language_score
from rowferry.llm.line_dedup import remove_repeated_lines
from rowferry.llm.mixing import mix_sources
from rowferry.session import build_session
from rowferry.workspace import ScratchSpace, materialise, eager_shuffle_cleanup


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely than not in one of the corpus's own languages."""
    return filter_by_language_score(docs, train_language_models(docs))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, drop documents left empty, and update `n_chars`."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, even if paraphrased."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight each source by the square root of its size, and shuffle the result."""
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedupe_lines),
    ("near_duplicates", dedupe_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with eager_shuffle_cleanup(spark), ScratchSpace(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
