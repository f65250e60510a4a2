"""Queries that read, validate and update the registry. Updates go to a copy under ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.functions.times import midnight
from trafficsift.jobs.discovery import load_ensemble
from trafficsift.jobs.incremental import split_into_loads
from trafficsift.jobs.registry_upkeep import backfill_categories, merge_deltas
from trafficsift.jobs.restatement import CleanTrafficTable
from trafficsift.operators import registry_reports
from trafficsift.operators.intake import parse_delta_records, get_rejected_records
from trafficsift.plans.common import (
    LOAD_DAYS,
    WarehouseSource,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.registry import get_entry_field, registered_keys


def registry_keys(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the distinct registry keys used to exclude traffic."""
    warehouse = open_warehouse(spark, data)
    return registry_reports.summarize_registry(
        warehouse.registry(), warehouse.fields.namespace
    )


def append_registry(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Merge delta files uploaded by other sites and return the new registry entries."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    registry = warehouse.writable_registry(f"{output}/registry")
    merge_deltas(warehouse.table("delta_csv"), registry, f"{output}/quarantine")
    return registry.additions().drop("bot_flag")


def delta_quarantine(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the uploaded delta lines a merge would reject, with reasons to send to the source site."""
    return get_rejected_records(
        parse_delta_records(open_warehouse(spark, data).table("delta_csv"))
    )


def registry_recheck(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Revalidate each registered key against the current rules and count the hits it excludes."""
    warehouse = open_warehouse(spark, data)
    ensemble = load_ensemble(warehouse)
    namespace = warehouse.fields.namespace
    return registry_reports.recheck_registry(
        warehouse.registry(), warehouse.hits(), ensemble, namespace
    )


def registry_category_upsert(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Backfill missing categories and return the registry entries, flagging those that changed."""
    warehouse = open_warehouse(spark, data)
    original_entries = warehouse.registry()
    registry = warehouse.writable_registry(
        f"{resolve_output_folder(spark, output)}/registry"
    )
    backfill_categories(registry, load_ensemble(warehouse))
    category = get_entry_field("category", registry.namespace)
    old_categories = original_entries.select(
        "entry_id", category.alias("old_category")
    ).distinct()
    return (
        registry.entries()
        .join(old_categories, "entry_id")
        .select(
            "entry_id",
            get_entry_field("user_agent", registry.namespace),
            category,
            (~category.eqNullSafe(F.col("old_category"))).alias("was_filled"),
        )
    )


def registration_lag(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Measure the lag between each bot's first received hit and its registration."""
    warehouse = open_warehouse(spark, data)
    entries = warehouse.registry()
    namespace = warehouse.fields.namespace
    return registry_reports.registration_lag(entries, warehouse.hits(), namespace)


def restate_clean_traffic(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Return the reporting table's history over daily loads, using each day's registry snapshot.

    The final load uses the full registry, excluding keys that the current rules do not confirm.
    """
    warehouse = open_warehouse(spark, data)
    entries = warehouse.registry()
    namespace = warehouse.fields.namespace
    registered_at = F.col("registered_at")
    snapshots = (
        entries.where(registered_at.isNull() | (registered_at < midnight(day)))
        for day in LOAD_DAYS
    )
    keys_per_load = [registered_keys(snapshot, namespace) for snapshot in snapshots]
    keys_per_load.append(
        registry_reports.get_confirmed_keys(
            entries, load_ensemble(warehouse), namespace
        )
    )
    table = CleanTrafficTable(spark, resolve_output_folder(spark, output))
    for (load, hits), keys in zip(
        split_into_loads(warehouse.hits(), LOAD_DAYS), keys_per_load
    ):
        table.apply(load, hits, keys)
    return table.history()
