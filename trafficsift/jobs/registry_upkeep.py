"""Registry maintenance outside of discovery: merging uploaded deltas and backfilling categories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.operators.classify import Ensemble
from trafficsift.operators.intake import (
    parse_delta_records,
    deduplicate_delta_records,
    get_rejected_records,
)
from trafficsift.operators.registry_reports import fill_categories
from trafficsift.sources.registry import Registry
from trafficsift.sources.scratch import materialize, scratch_scope
from trafficsift.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def merge_deltas(
    lines: DataFrame, registry: Registry, quarantine_path: str
) -> DataFrame:
    """Register the new bots from uploaded delta files and return the rejected lines.

    Rejected lines are written with their ``reason`` as the next version in ``quarantine_path``.
    Partially written files are left for a later merge.
    """
    with scratch_scope(registry.spark):
        records = materialize(parse_delta_records(lines))
        quarantined = VersionedFolder(registry.spark, quarantine_path).write(
            get_rejected_records(records)
        )
        registry.add(deduplicate_delta_records(records))
    return quarantined


def backfill_categories(registry: Registry, ensemble: Ensemble) -> int:
    """Backfill missing categories from the ensemble's rules and merge duplicate entries.

    Returns the number of entries filled. The registry is rewritten only if something changes.
    """
    entries = registry.entries()
    with scratch_scope(registry.spark):
        updated = materialize(fill_categories(entries, ensemble, registry.namespace))
        n_filled, n_entries = updated.agg(
            F.count_if("was_filled"), F.count("*")
        ).first()
        if n_filled or n_entries < entries.count():
            registry.replace(updated.drop("was_filled"))
    log.info("Filled in %d of %d categories", n_filled, n_entries)
    return n_filled
