"""Detect and remove automated traffic in clickstream tables and streams with Spark."""

from trafficsift.jobs.discovery import run_discovery
from trafficsift.jobs.review import run_review
from trafficsift.operators.agents import exclude_registered
from trafficsift.operators.builtin_rules import ALLOWLIST, KEYWORDS, STARTER_CATALOG
from trafficsift.operators.classify import (
    Detector,
    Ensemble,
    classify,
    classify_repeated,
)
from trafficsift.operators.features import session_features
from trafficsift.operators.plugins import (
    installed_parsers,
    python_categorizer,
    python_detector,
)
from trafficsift.operators.rules import Rule, RulePack
from trafficsift.operators.sessions import session_rollup, sessionize
from trafficsift.session import build_session
from trafficsift.sources.hits import HitFields
from trafficsift.sources.registry import Registry
from trafficsift.sources.warehouse import CatalogWarehouse, Warehouse

__version__ = "0.2.0"

__all__ = [
    "ALLOWLIST",
    "KEYWORDS",
    "STARTER_CATALOG",
    "CatalogWarehouse",
    "Detector",
    "Ensemble",
    "HitFields",
    "Registry",
    "Rule",
    "RulePack",
    "Warehouse",
    "build_session",
    "classify",
    "classify_repeated",
    "exclude_registered",
    "installed_parsers",
    "python_categorizer",
    "python_detector",
    "run_discovery",
    "run_review",
    "session_features",
    "session_rollup",
    "sessionize",
]
