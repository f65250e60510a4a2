"""Bot classification queries for user agents and hits across all sites."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.jobs.csv_intake import classify_agent_files
from trafficsift.jobs.discovery import load_ensemble
from trafficsift.jobs.incremental import VerdictTable, split_into_loads
from trafficsift.operators.agents import distinct_agents
from trafficsift.operators.builtin_rules import KEYWORDS
from trafficsift.operators.classify import (
    VERDICT_COLUMNS,
    classify,
    classify_repeated,
    matches_pack,
)
from trafficsift.operators.plugins import (
    installed_parsers,
    python_categorizer,
    python_detector,
)
from trafficsift.operators.rules import load_packs, match_rule_packs
from trafficsift.plans.common import (
    LOAD_DAYS,
    WarehouseSource,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.warehouse import RULES_TABLE


def classify_agents(
    spark: SparkSession, data: WarehouseSource, min_votes: int = 1
) -> DataFrame:
    """Classify each distinct user agent using the allowlist, rule packs and keywords."""
    warehouse = open_warehouse(spark, data)
    return classify(
        distinct_agents(warehouse.hits()), load_ensemble(warehouse, min_votes)
    )


def match_keywords(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Flag user agents that match the built-in keywords. No rules table is required."""
    agents = distinct_agents(open_warehouse(spark, data).hits())
    return agents.withColumn("matched", matches_pack(F.col("user_agent"), KEYWORDS))


def match_rule_pack(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the first matching rule for each user agent and rule pack that matches it."""
    warehouse = open_warehouse(spark, data)
    packs = load_packs(warehouse.table(RULES_TABLE))
    return match_rule_packs(distinct_agents(warehouse.hits()), list(packs.values()))


def classify_hits(
    spark: SparkSession, data: WarehouseSource, min_votes: int = 1
) -> DataFrame:
    """Classify each hit by its user agent."""
    warehouse = open_warehouse(spark, data)
    classified = classify_repeated(
        warehouse.hits(), load_ensemble(warehouse, min_votes)
    )
    return classified.select("dataset", "hit_id", *VERDICT_COLUMNS)


def classify_csv(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Classify exported server log records, write the verdicts to CSV and read them back."""
    warehouse = open_warehouse(spark, data)
    report = classify_agent_files(
        warehouse.table("agent_csv"),
        load_ensemble(warehouse),
        output=resolve_output_folder(spark, output),
    )
    return report.verdicts


def incremental_verdicts(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Ingest hits in daily incremental loads and return the table of verdicts and hit counts."""
    warehouse = open_warehouse(spark, data)
    table = VerdictTable(
        spark, resolve_output_folder(spark, output), load_ensemble(warehouse)
    )
    for load_id, hits in split_into_loads(warehouse.hits(), LOAD_DAYS):
        table.apply(load_id, hits)
    return table.read()


def custom_detector(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Classify user agents at a two-vote threshold, adding a Python detector for contact info."""

    def has_contact_info(user_agent: str) -> bool:
        comment = user_agent[user_agent.index("(") :]
        return "@" in comment or "+http" in comment

    warehouse = open_warehouse(spark, data)
    ensemble = load_ensemble(warehouse, min_votes=2)
    ensemble = ensemble.with_detector(python_detector("contact", has_contact_info))
    return classify(distinct_agents(warehouse.hits()), ensemble)


def custom_categorizer(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Categorize bots by product name with a Python function, unless they spoof a browser."""

    def extract_product_name(user_agent: str) -> str | None:
        product = user_agent[: user_agent.index("/")]
        return None if product == "Velzora" else product.lower()

    warehouse = open_warehouse(spark, data)
    ensemble = replace(
        load_ensemble(warehouse), categorizer=python_categorizer(extract_product_name)
    )
    verdicts = classify(distinct_agents(warehouse.hits()), ensemble)
    return verdicts.select("user_agent", "is_bot", "category")


def classify_with_external_parsers(
    spark: SparkSession, data: WarehouseSource
) -> DataFrame:
    """Classify user agents using the keywords and any installed third-party parsers."""
    return classify(
        distinct_agents(open_warehouse(spark, data).hits()), installed_parsers()
    )
