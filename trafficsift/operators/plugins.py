"""Detectors and categorizers built from Python functions that take a single user agent.

They run on the executors over Arrow batches. If a function raises for an agent, its vote or
category for that agent is null and the job continues.
"""

from __future__ import annotations

import importlib.util
import logging
from collections.abc import Callable, Iterator
from contextlib import suppress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficsift.operators.builtin_rules import KEYWORDS
from trafficsift.operators.classify import Detector, Ensemble

log = logging.getLogger(__name__)

AgentFunction = Callable[[str], object]


def python_detector(name: str, predicate: AgentFunction) -> Detector:
    """Create a detector that flags agents for which ``predicate(agent)`` is truthy."""
    return Detector(name, _make_agent_udf(lambda: predicate, "boolean"))


def python_categorizer(categorize: AgentFunction) -> Callable[[Column], Column]:
    """Create a categorizer that calls ``categorize(agent)``. It is applied to bots only."""
    return _make_agent_udf(lambda: categorize, "string")


def installed_parsers(min_votes: int = 1) -> Ensemble:
    """Build an ensemble of the installed third-party agent parsers and the keyword detector.

    A missing parser is skipped with a warning; ``min_votes`` is not adjusted. Parsers must also
    be installed on the executors.
    """

    # Nested functions are serialized by value and import the parsers only on the executors.
    def load_device_detector() -> AgentFunction:
        parser = importlib.import_module("device_detector.parser.device.bot").Bot
        return lambda agent: parser(agent, None).parse().is_bot()

    def load_device_categorizer() -> AgentFunction:
        parser = importlib.import_module("device_detector.parser.device.bot").Bot
        return lambda agent: parser(agent, None).parse().ua_data.get("category")

    def load_crawler_user_agents() -> AgentFunction:
        return importlib.import_module("crawleruseragents").is_crawler

    def load_crawlerdetect() -> AgentFunction:
        return importlib.import_module("crawlerdetect").CrawlerDetect().isCrawler

    parsers = {
        "device_detector": ("device_detector", load_device_detector),
        "crawler_user_agents": ("crawleruseragents", load_crawler_user_agents),
        "crawlerdetect": ("crawlerdetect", load_crawlerdetect),
    }
    detectors = {}
    for name, (module, loader) in parsers.items():
        if importlib.util.find_spec(module):
            detectors[name] = Detector(name, _make_agent_udf(loader, "boolean"))
        else:
            log.warning(
                "Detector %s does not vote: module %s is not installed", name, module
            )
    categorizer = (
        _make_agent_udf(load_device_categorizer, "string")
        if "device_detector" in detectors
        else None
    )
    return Ensemble((*detectors.values(), KEYWORDS), min_votes, categorizer=categorizer)


def _make_agent_udf(
    loader: Callable[[], AgentFunction], spark_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``loader`` once per task and its result on each non-null agent."""

    def coerce_result(result: object) -> object:
        return (
            bool(result) if spark_type == "boolean" else str(result).encode().decode()
        )

    def evaluate_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        agent_function = loader()

        def evaluate_agent(agent: str) -> object:
            with suppress(Exception):
                result = agent_function(agent)
                return None if result is None else coerce_result(result)
            return None

        for agents in batches:
            yield pd.Series(
                [None if a is None else evaluate_agent(a) for a in agents], dtype=object
            )

    return lambda agent: F.pandas_udf(evaluate_batches, spark_type)(agent)
