"""Queries that scan and profile the hit tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.functions.flags import coerce_flag
from trafficsift.operators import agents, profiling
from trafficsift.plans.common import RUN_DATE, WarehouseSource, open_warehouse
from trafficsift.sources.scratch import materialize


def scan_hits(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Read hits from all sites into one flat schema, normalizing each site's cart flag type."""
    return open_warehouse(spark, data).hits().drop("client_ip", "received_at")


def scan_datasets(
    spark: SparkSession,
    data: WarehouseSource,
    datasets: Sequence[str] = ("shop", " Outlet ", "MARKET", "legacy", "Shop"),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report the read status and usable hit counts for user-supplied dataset names."""
    scan = (
        open_warehouse(spark, data)
        .needing("hit_id", "ts", "visitor_id", "user_agent")
        .scan(datasets)
    )
    return scan.attempt(
        lambda readable: materialize(
            profiling.summarize_dataset_health(readable, run_date)
        )
    )


def profile_cart_flag(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Report each site's cart flag type, its most frequent values and which count as a cart add."""
    warehouse = open_warehouse(spark, data)

    def profile_dataset(dataset: str) -> DataFrame:
        field_path = warehouse.fields.path("cart_add")
        value_counts = profiling.profile_field(warehouse.raw_hits(dataset), field_path)
        return value_counts.select(
            F.lit(dataset).alias("dataset"),
            "row_rank",
            "raw_value",
            "field_type",
            "n_hits",
            coerce_flag(F.col("value"), value_counts.schema["value"].dataType).alias(
                "cart_add"
            ),
        )

    return reduce(DataFrame.unionByName, map(profile_dataset, warehouse.datasets))


def distinct_agents(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each raw user agent in the lookback window with its sites and first/last seen times."""
    return agents.summarize_agent_activity(
        agents.lookback(open_warehouse(spark, data).hits(), run_date)
    )


def canonical_agents(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Deduplicate user agents by normalized key over all history, with variant and hit counts."""
    return agents.deduplicate_agents(
        agents.aggregate_agent_traffic(open_warehouse(spark, data).hits()),
        F.count("*").alias("n_spellings"),
        F.sum("n_hits").alias("n_hits"),
    )
