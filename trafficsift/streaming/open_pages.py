"""Buffer page visits for sessions that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder

_VISITS = "visitor_id string, slot bigint, page_url string, batch bigint"
_BATCH_INDEX_SCHEMA = "batch bigint, first_slot bigint, last_slot bigint, n_open bigint"


class PageVisitBuffer:
    """A buffer of each batch's distinct visits, written once and read back when their slots close.

    A batch index (``ledger``) tracks each batch's slot range and open visit count. A batch with no
    open visits is dropped from the index, and its files are deleted if this run wrote them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._visits = VersionedFolder(spark, f"{path}/visits")
        self._ledger = VersionedFolder(spark, f"{path}/ledger")

    def is_settled(self, batch_id: int) -> bool:
        """Return whether :meth:`settle` has committed this batch."""
        return batch_id in self._ledger

    def ledger(self) -> DataFrame:
        """Read the index of batches with open visits. Other versions of ``visits`` may expire."""
        return self._ledger.read_latest(_BATCH_INDEX_SCHEMA)

    def add(self, batch_id: int, visits: DataFrame) -> None:
        """Deduplicate and store a batch's ``visitor_id, slot, page_url`` rows."""
        batch_visits = visits.distinct().withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        self._visits.write(batch_visits.sortWithinPartitions("slot"), batch_id)

    def take(self, batch_id: int, slots: DataFrame) -> DataFrame | None:
        """Return the visits up to this batch that match ``slots`` on ``visitor_id, slot``.

        Returns ``None`` if ``slots`` is empty.
        """
        min_slot, max_slot = slots.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None:
            return None
        overlaps = (F.col("first_slot") <= max_slot) & (F.col("last_slot") >= min_slot)
        overlapping_batch_ids = [
            row.batch for row in self.ledger().where(overlaps).collect()
        ]
        buffered_visits = self._visits.read([*overlapping_batch_ids, batch_id], _VISITS)
        visits_in_range = buffered_visits.where(
            F.col("slot").between(min_slot, max_slot)
        )
        return materialize(
            lookup(visits_in_range, slots, "visitor_id", "slot", how="left_semi")
        )

    def settle(self, batch_id: int, consumed_visits: DataFrame | None) -> None:
        """Commit added and consumed visits to the index and release fully consumed batches."""

        def build_deltas(visits: DataFrame, delta: int) -> DataFrame:
            return visits.select("batch", "slot", "slot", F.lit(delta))

        entries = self.ledger().union(
            build_deltas(self._visits.read([batch_id], _VISITS), 1)
        )
        entries = (
            entries
            if consumed_visits is None
            else entries.union(build_deltas(consumed_visits, -1))
        )
        slot_bounds = F.min("first_slot"), F.max("last_slot")
        totals = entries.groupBy("batch").agg(*slot_bounds, F.sum("n_open"))
        index_df = self._ledger.write(
            totals.toDF(*entries.columns).where("n_open > 0"), batch_id
        )
        self._ledger.drop_superseded()
        self._visits.release(
            {*self._visits.versions()} - {row.batch for row in index_df.collect()}
        )
