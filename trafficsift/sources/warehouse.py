"""Resolve and read input tables from a folder of Parquet tables or a catalog database."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from trafficsift.sources import files
from trafficsift.sources.hits import (
    HIT_COLUMNS,
    HitFields,
    MissingFieldError,
    flatten_hits,
)
from trafficsift.sources.registry import Registry, registered_keys

log = logging.getLogger(__name__)

DATASETS = ("shop", "outlet", "market")
REGISTRY_TABLE = "bot_registry"
RULES_TABLE = "bot_rules"
NETWORKS_TABLE = "network_ranges"
REVIEWS_TABLE = "visitor_reviews"

Result = TypeVar("Result")

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


def normalize_dataset_names(names: Iterable[str]) -> list[str]:
    """Trim, lowercase and deduplicate names, then validate them to prevent path traversal."""
    normalized_names = list(dict.fromkeys(name.strip().lower() for name in names))
    invalid_names = [
        name for name in normalized_names if not re.fullmatch("[a-z0-9_]+", name)
    ]
    if invalid_names:
        raise ValueError(
            f"Dataset names may only hold a-z, 0-9 and underscores: {invalid_names}"
        )
    return normalized_names


@dataclass(frozen=True)
class DatasetScan:
    """Flattened hits for each readable dataset, and the reason for each skipped dataset."""

    readable: dict[str, DataFrame]
    skipped: dict[str, str]

    @property
    def hits(self) -> DataFrame:
        """The union of hits from all readable datasets."""
        return reduce(DataFrame.unionByName, self.readable.values())

    def where(self, condition: Column) -> DatasetScan:
        """Return a copy with each dataset's hits filtered by ``condition``."""
        filtered = {name: hits.where(condition) for name, hits in self.readable.items()}
        return replace(self, readable=filtered)

    def without(self, skip_reasons: dict[str, str]) -> DatasetScan:
        """Log and skip the given datasets, failing only if no readable dataset remains."""
        for name, reason in skip_reasons.items():
            log.warning("Skipping dataset %s: %s", name, reason)
        readable = {
            name: hits
            for name, hits in self.readable.items()
            if name not in skip_reasons
        }
        if not readable:
            raise LookupError(f"No dataset is readable: {self.skipped | skip_reasons}")
        return DatasetScan(readable, self.skipped | skip_reasons)

    def attempt(self, job: Callable[[DatasetScan], Result]) -> Result:
        """Run an idempotent job, retrying without any datasets that cannot be read.

        Datasets are checked individually only after the job fails. A dataset with a read error is
        skipped entirely, since using only its valid files would report partial traffic as
        complete. If every dataset is readable, the original error is re-raised.
        """
        try:
            return job(self)
        except _SPARK_ERRORS:
            errors = {
                name: _get_read_error(hits) for name, hits in self.readable.items()
            }
            if not any(errors.values()):
                raise
        return self.without(
            {name: error for name, error in errors.items() if error}
        ).attempt(job)


def _get_read_error(hits: DataFrame) -> str | None:
    try:
        hits.write.format("noop").mode("append").save()
    except _SPARK_ERRORS as error:
        return _summarize_error(error)
    return None


def _summarize_error(error: Exception) -> str:
    return " ".join(str(error).splitlines()[:2])


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as ``<location>/<name>.parquet``; hit tables are ``<dataset><suffix>``.

    ``datasets`` and ``registry_name`` are defaults that individual jobs can override.
    """

    spark: SparkSession
    location: str
    fields: HitFields = HitFields()
    suffix: str = "_hits"
    datasets: tuple[str, ...] = DATASETS
    registry_name: str = REGISTRY_TABLE

    @property
    def main_site(self) -> str:
        """The first dataset, used for session analysis and classifier training."""
        return self.datasets[0]

    def needing(self, *columns: str) -> Warehouse:
        """Return a copy that reads only the given hit columns, allowing others to be missing."""
        unused_fields = {name: None for name in HIT_COLUMNS if name not in columns}
        return replace(self, fields=replace(self.fields, **unused_fields))

    def path_of(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.location.rstrip('/')}/{name}.parquet"

    def table_names(self) -> list[str]:
        """Return the names of all tables."""
        names = files.list_names(self.spark, self.location)
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def has_table(self, name: str) -> bool:
        """Return whether a table with this exact name exists."""
        return files.exists(self.spark, self.path_of(name))

    def table(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self.spark.read.parquet(self.path_of(name))

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read a table as a file stream using its stored schema."""
        path = self.path_of(name)
        if not files.is_folder(self.spark, path):
            # The file stream source accepts a single file only as a glob pattern.
            path = self.path_of(f"{{{name}}}")
        reader = self.spark.readStream.schema(self.table(name).schema)
        return reader.options(**options).parquet(path)

    def resolve(self, name: str) -> str:
        """Resolve a table name, falling back to a unique prefix match to handle renamed tables."""
        if self.has_table(name):
            return name
        matches = [
            table_name
            for table_name in self.table_names()
            if table_name.startswith(name)
        ]
        if len(matches) != 1:
            raise LookupError(
                f"Expected one table starting with {name!r}, but found {matches}"
            )
        log.warning("There is no table %s; using %s", name, matches[0])
        return matches[0]

    def raw_hits(self, dataset: str) -> DataFrame:
        """Read one site's hits in their nested schema."""
        return self.table(dataset + self.suffix)

    def hits(self, *datasets: str) -> DataFrame:
        """Union the flattened hits of the given datasets (default: all). Each must be readable."""
        names = normalize_dataset_names(datasets or self.datasets)
        flat_dfs = [
            flatten_hits(self.raw_hits(name), name, self.fields) for name in names
        ]
        return reduce(DataFrame.unionByName, flat_dfs)

    def scan(self, datasets: Iterable[str] | None = None) -> DatasetScan:
        """Open the datasets, skipping any that are missing or fail to load."""
        readable, skipped = {}, {}
        for name in normalize_dataset_names(
            self.datasets if datasets is None else datasets
        ):
            try:
                if self.has_table(name + self.suffix):
                    readable[name] = self.hits(name)
                else:
                    skipped[name] = f"there is no table {name}{self.suffix}"
            except (MissingFieldError, *_SPARK_ERRORS) as error:
                skipped[name] = _summarize_error(error)
        return DatasetScan(readable, {}).without(skipped)

    def registry(self, name: str | None = None) -> DataFrame:
        """Read entries from a table found by :meth:`resolve` or from a :class:`Registry` folder."""
        name = name or self.registry_name
        if "/" in name:
            return Registry(self.spark, name, self.fields.namespace).entries()
        return self.table(self.resolve(name))

    def registered_keys(self, name: str | None = None) -> DataFrame:
        """Return the distinct user agent keys in the registry."""
        return registered_keys(self.registry(name), self.fields.namespace)

    def writable_registry(self, path: str) -> Registry:
        """Open the registry at ``path``, seeding it from this warehouse if it does not exist."""
        return Registry.seeded(self.registry(), path, self.fields.namespace)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by the catalog database named by ``location``."""

    def path_of(self, name: str) -> str:
        return f"{self.location}.{name}"

    def table_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self.location)
        return sorted(table.name for table in tables if not table.isTemporary)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.path_of(name))

    def table(self, name: str) -> DataFrame:
        # Refresh the cached file listing, since other jobs may have added files.
        self.spark.catalog.refreshTable(self.path_of(name))
        return self.spark.table(self.path_of(name))

    def stream(self, name: str, **options: object) -> DataFrame:
        return self.spark.readStream.options(**options).table(self.path_of(name))
