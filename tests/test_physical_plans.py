"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id, when

from rowferry.jobs import forum, previews, validation
from rowferry.operators.copy import copy_without_orphans
from rowferry.operators.key_order import KeyOrder
from rowferry.operators.lookup import Lookup
from rowferry.operators.project import normalise
from rowferry.sources.parquet import ParquetTarget
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def without_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [previews.scan_key_range, previews.scan_offset_page])
def test_key_bounds_are_pushed_down_to_scan(spark, sample, job):
    assert (
        "GreaterThanOrEqual(id,"
        in get_physical_plan(job(spark, sample)).split("PushedFilters")[1]
    )


def test_ranking_avoids_single_partition_window(spark, sample):
    votes_df = forum.ForumSource(spark, sample).read(forum.VOTES)
    page_df = KeyOrder(votes_df, "id").between(0, 5_000, "at")
    for ranked_df in (page_df, validation.find_missing_key_ranges(spark, sample)):
        assert "Window" in get_physical_plan(
            ranked_df
        ) and "SinglePartition" not in get_physical_plan(ranked_df)


def test_ranking_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("rowferry.operators.key_order.BUCKET_ROWS", 1_000)
    order = KeyOrder(spark.range(200_000), "id")
    assert (
        len(order.buckets) > 150
        and max(bucket.rows for bucket in order.buckets) < 2_000
    )
    assert get_physical_plan(order.between(9_000, 99_000, "at")).count("Exchange") == 1


def test_copying_and_encoding_use_single_codegen_stage(spark, sample):
    posts_df = forum.ForumSource(spark, sample).read(forum.POSTS)
    for plan in map(
        get_physical_plan,
        (normalise(posts_df), previews.encode_csv_records(spark, sample)),
    ):
        assert (
            plan.startswith("*(1) Project")
            and "Exchange" not in plan
            and "Python" not in plan
        )


def test_top_users_prunes_columns_and_avoids_global_sort(spark, sample):
    plan = get_physical_plan(validation.top_users_by_reputation(spark, sample))
    assert "TakeOrderedAndProject(limit=10" in plan and "Exchange" not in plan
    assert "ReadSchema: struct<id:bigint,display_name:string,reputation:int>" in plan


def test_non_broadcast_lookup_avoids_hot_key_skew(
    spark, monkeypatch, without_automatic_broadcast
):
    monkeypatch.setattr("rowferry.operators.lookup.BROADCAST_BYTES", 1_000)
    lookup = Lookup(spark.range(30_000).toDF("key"), ["key"])
    assert "Broadcast" not in get_physical_plan(
        lookup.matching(spark.range(30_000).toDF("key"))
    )

    is_hot = col("id") % 3 == 0
    skewed_df = spark.range(30_000, numPartitions=6).select(
        when(is_hot, 7).otherwise(col("id"))
    )
    joined_df = lookup.matching(skewed_df.toDF("key")).withColumn(
        "task", spark_partition_id()
    )
    task_counts_df = joined_df.groupBy("task").agg(
        count_if(col("key") == 7).alias("hot"), count("*")
    )
    _, hot_key_counts, row_counts = zip(*task_counts_df.collect())
    assert sum(row_counts) == 30_000 and max(hot_key_counts) < 2_000


def test_orphan_quarantine_avoids_sort_with_default_writer_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    target = ParquetTarget(session, str(tmp_path))
    flags = {"missing": ("id", session.range(2))}
    copy_without_orphans(
        session.range(3), flags, target.table("kept"), target.table("orphans")
    )
    assert_rows(target.table("orphans").read(), [(2, True)])

    status_store = session._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 8, 0), 8
    )
    plans = [
        recent_executions.apply(i).physicalPlanDescription()
        for i in range(recent_executions.size())
    ]
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "__orphan" in plan
    ]
    assert write_plans and not any("Sort " in plan for plan in write_plans)
