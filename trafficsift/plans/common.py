"""Defaults and helpers shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trafficsift.operators.features import (
    FEATURES,
    LABEL,
    label_sessions,
    session_features,
)
from trafficsift.operators.learning import stratified_split, train
from trafficsift.operators.sessions import session_rollup
from trafficsift.sources.scratch import materialize, new_scratch_path
from trafficsift.sources.warehouse import Warehouse

# A directory of tables in the default layout, or a Warehouse instance for a custom layout.
WarehouseSource = str | Warehouse

# Default run date, fixed so that results are reproducible.
RUN_DATE = date(2024, 1, 31)

# Cutoff dates for incremental loads. A new load starts at midnight on each date.
LOAD_DAYS = (date(2024, 1, 28), date(2024, 1, 29), date(2024, 1, 30))


def open_warehouse(spark: SparkSession, data: WarehouseSource) -> Warehouse:
    """Return ``data`` if it is already a Warehouse, otherwise open one at that path."""
    return data if isinstance(data, Warehouse) else Warehouse(spark, data)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path scoped to the Spark application."""
    return output or new_scratch_path(spark, "output")


def load_session_features(
    warehouse: Warehouse, dataset: str | None = None
) -> DataFrame:
    """Sessionize a site's hits and compute session features. Defaults to the main site."""
    return session_features(
        session_rollup(warehouse.hits(dataset or warehouse.main_site))
    )


def load_labelled_sessions(
    warehouse: Warehouse, dataset: str | None = None
) -> DataFrame:
    """Load a site's session features, labelled by whether the user agent is registered."""
    return label_sessions(
        load_session_features(warehouse, dataset), warehouse.registered_keys()
    )


def load_training_sessions(
    warehouse: Warehouse, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Load the main site's labelled sessions with ``columns`` and a stratified train/test split."""
    sessions = load_labelled_sessions(warehouse).select("session_id", LABEL, *columns)
    return stratified_split(materialize(sessions))


def train_and_save_main_model(warehouse: Warehouse) -> str:
    """Train the classifier on the main site, save it and return the model path."""
    path = new_scratch_path(warehouse.spark, "model")
    train(load_training_sessions(warehouse)).save(warehouse.spark, path)
    return path
