"""Aggregation helpers for report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.flags import percent


def count_hits_per_agent(hits: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate ``n_hits`` by raw agent and ``keys`` to reduce the input to later joins."""
    return hits.groupBy(*keys, "user_agent").agg(F.count("*").alias("n_hits"))


def sum_hits_where(condition: Column | str) -> Column:
    """Sum ``n_hits`` over the pre-aggregated rows matching a condition; 0 if none match."""
    predicate = F.col(condition) if isinstance(condition, str) else condition
    return F.coalesce(F.sum(F.when(predicate, F.col("n_hits"))), F.lit(0))


def compute_flag_rate(df: DataFrame, flag: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_flagged``, ``n_rows`` and ``percent`` for a boolean or 0/1 column."""
    counts = df.groupBy(*by).agg(
        F.count_if(F.col(flag).cast("boolean")).alias("n_flagged"),
        F.count("*").alias("n_rows"),
    )
    return counts.withColumn("percent", percent("n_flagged", "n_rows"))


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.agg(F.array(*agg_structs).alias("outcomes")).select(F.inline("outcomes"))


def fill_missing_groups(
    report: DataFrame, key: str, values: Sequence[object]
) -> DataFrame:
    """Return the report with one row per expected key, filling missing groups with nulls."""
    keys = F.explode(F.lit(list(dict.fromkeys(values)))).alias(key)
    return (
        report.sparkSession.range(1, numPartitions=1)
        .select(keys)
        .join(report, key, "left")
    )
