"""Profile hit tables and check their health before a pipeline run."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.operators.agents import DISCOVERY_LOOKBACK_DAYS, is_recent
from trafficsift.operators.aggregates import fill_missing_groups
from trafficsift.operators.ordering import top_k_rows
from trafficsift.sources.hits import field_type
from trafficsift.sources.warehouse import DatasetScan


def profile_field(raw_hits: DataFrame, field_path: str, k: int = 10) -> DataFrame:
    """Return a nested field's type and ``k`` most frequent values, as stored and as strings."""
    type_name = field_type(raw_hits.schema, field_path).simpleString()
    counts = raw_hits.groupBy(F.col(field_path).alias("value")).agg(
        F.count("*").alias("n_hits")
    )
    profile = counts.withColumns(
        {"raw_value": F.col("value").cast("string"), "field_type": F.lit(type_name)}
    )
    return top_k_rows(profile, k, F.desc("n_hits"), "raw_value")


def summarize_dataset_health(
    scan: DatasetScan, run_date: date, lookback_days: int = DISCOVERY_LOOKBACK_DAYS
) -> DataFrame:
    """Return each requested dataset's status (``read`` or ``skipped``) and usable hit counts."""

    def compute_hit_counts(name: str) -> DataFrame:
        return scan.readable[name].agg(
            F.lit(name).alias("dataset"),
            F.lit("read").alias("status"),
            F.count("*").alias("n_hits"),
            F.count_distinct("hit_id").alias("n_distinct_hits"),
            F.count_if(is_recent(run_date, lookback_days)).alias("n_recent"),
            F.count("visitor_id").alias("n_identified"),
            F.count_if(F.trim("user_agent") != "").alias("n_with_agent"),
        )

    hit_counts = reduce(DataFrame.unionByName, map(compute_hit_counts, scan.readable))
    requested = [*scan.readable, *scan.skipped]
    return fill_missing_groups(hit_counts, "dataset", requested).fillna(
        {"status": "skipped"}
    )
