import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from trafficsift.operators import joins
from trafficsift.session import configured

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def hits(spark):
    """Return skewed hits: four hot keys (matched, unmatched, null, empty) cover 2/3 of the rows."""
    agent_expr = (
        "array('bot', 'browser', NULL, '', string(id), string(id))[int(id % 6)]"
    )
    return spark.range(0, 12_000, numPartitions=8).select(
        F.expr(agent_expr).alias("agent")
    )


@pytest.fixture
def listed(spark):
    return spark.range(3000).selectExpr(
        "IF(id = 0, 'bot', string(id)) AS agent", "id AS fact"
    )


@pytest.mark.parametrize("room", [1, 1000, joins.MAX_BROADCAST_BYTES])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_bulk_lookup_matches_plain_join(monkeypatch, hits, listed, how, room):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    joined = joins.bulk_lookup(hits, listed, "agent", how)
    assert_same_table(joined.toArrow(), hits.join(listed, "agent", how).toArrow())


def test_hot_keys_are_not_shuffled_when_lookup_table_is_large(
    spark, monkeypatch, hits, listed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined = joins.bulk_lookup(hits, listed, "agent")
        key_counts_by_partition = joined.groupBy(
            "agent", F.spark_partition_id()
        ).count()
        assert key_counts_by_partition.agg(F.max("count")).first()[0] == 12_000 / 6 / 8
        assert joins.bulk_lookup(hits.limit(0), listed, "agent").isEmpty()
