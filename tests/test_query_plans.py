"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from trafficsift import Warehouse, classify, exclude_registered
from trafficsift.operators.agents import mark_registered
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING
from trafficsift.operators.sessions import HEAVY_HITS_SETTING, apply_per_session
from trafficsift.operators.signals import extended_features
from trafficsift.plans import discovery, sessions, traffic
from trafficsift.session import configured

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def get_executed_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_discovery_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_executed_plan(discovery.new_user_agents(spark, small_tables))
    assert (
        plan.count("struct<ts:timestamp,ns:struct<device:struct<useragent:string>>>")
        == 3
    )
    assert plan.count("GreaterThanOrEqual(ts,") == 3


def test_new_agents_are_deduplicated_before_any_sort_or_join(spark, small_tables):
    plan = get_executed_plan(discovery.new_user_agents(spark, small_tables))
    after_dedup, _, before_dedup = plan.rpartition("HashAggregate(keys=[user_agent")
    assert after_dedup.count("Join") == 1
    assert "Sort" not in before_dedup and "Join" not in before_dedup


def test_classification_runs_one_regex_scan_without_python_udf_or_shuffle(
    spark, small_tables
):
    bots_df = classify(Warehouse(spark, small_tables).hits("shop")).where(
        "is_bot AND category <> ''"
    )
    plan = get_executed_plan(bots_df)
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        sessions.sessionize,
        sessions.session_features,
        sessions.path_entropy,
        sessions.inter_hit_stats,
        sessions.peak_hit_rate,
        sessions.sequential_walks,
    ],
)
def test_session_queries_shuffle_once_without_skew(spark, small_tables, query):
    assert get_executed_plan(query(spark, small_tables)).count("Exchange") == 1


def test_peak_hit_rate_does_not_explode_rows_without_skew(spark, small_tables):
    assert "Generate" not in get_executed_plan(
        sessions.peak_hit_rate(spark, small_tables)
    )


@pytest.mark.parametrize(("heavy_hits", "most_shuffles"), [("50000", 1), ("30", 9)])
def test_extended_features_scan_hits_once(
    spark, small_tables, heavy_hits, most_shuffles
):
    warehouse = Warehouse(spark, small_tables)
    with configured(spark, {HEAVY_HITS_SETTING: heavy_hits}):
        plan = get_executed_plan(
            extended_features(warehouse.hits("shop"), warehouse.table("network_ranges"))
        )
    assert plan.count("shop_hits.parquet") == 1
    assert len(re.findall(r"hashpartitioning\(visitor_id#\d+, \d", plan)) == 1
    assert plan.count("Exchange hashpartitioning") <= most_shuffles


def test_all_heavy_visitors_use_large_group_ordering(spark):
    hits_df = spark.range(30_000).selectExpr(
        "string(id % 15000) AS visitor_id", "timestamp_seconds(0) AS ts"
    )

    def add_ordering_flag(sessionized_df, ordering):
        return sessionized_df.withColumn(
            "is_safe", F.lit(ordering is LARGE_GROUP_ORDERING)
        )

    with configured(spark, {HEAVY_HITS_SETTING: "1"}):
        assert (
            apply_per_session(hits_df, add_ordering_flag).where("is_safe").count()
            == 30_000
        )


def test_network_enrichment_uses_broadcast_hash_join(spark, small_tables):
    with configured(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(traffic.enrich_network(spark, small_tables))
    assert "BroadcastHashJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_top_pages_are_limited_before_shuffle(spark, small_tables):
    plan = get_executed_plan(traffic.ai_crawler_pages(spark, small_tables))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("join", [mark_registered, exclude_registered])
def test_uses_skew_join_when_registry_is_too_large_to_broadcast(spark, join):
    agent_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    hits_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "user_agent", agent_col
    )
    registered_keys = spark.range(5000).selectExpr("string(id) AS ua_key").distinct()
    with configured(spark, SKEW_JOIN_CONF):
        joined_df = join(hits_df, registered_keys)
        joined_df.collect()
        assert "skew=true" in get_executed_plan(joined_df)


def test_large_session_stays_distributed_across_partitions(spark):
    hits_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS visitor_id", "timestamp_seconds(id) AS ts"
    )

    def add_partition_id(sessionized_df, ordering):
        return sessionized_df.withColumn("task", F.spark_partition_id())

    with configured(spark, {HEAVY_HITS_SETTING: "1000"}):
        hot_session_df = apply_per_session(hits_df, add_partition_id).where(
            "session_id = 'hot_1'"
        )
        partition_sizes = [
            size for _, size in hot_session_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 1250
