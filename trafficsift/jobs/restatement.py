"""A reporting table that restates historical traffic when the registry changes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.functions.agents import agent_key
from trafficsift.functions.times import midnight, utc_date
from trafficsift.jobs.incremental import LoadLog
from trafficsift.operators.agents import mark_registered
from trafficsift.operators.aggregates import sum_hits_where
from trafficsift.operators.joins import bulk_lookup, lookup
from trafficsift.session import configured
from trafficsift.sources import files
from trafficsift.sources.hits import HIT_SCHEMA
from trafficsift.sources.scratch import materialize, scratch_scope

_DAY = ("dataset", "received_day")
_KNOWN = "ua_key string"
_ARRIVALS = "dataset string, received_day date, ua_key string, n_hits bigint"
_HISTORY = (
    "load_no int, dataset string, received_day date, "
    "n_clean_hits bigint, n_removed bigint, n_restored bigint"
)
# Write tasks sort hits by output partition at 10x their on-disk size. This limit avoids spilling.
_SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m"}


class CleanTrafficTable:
    """All hits loaded so far whose agent was not registered as of the latest load.

    Hits are partitioned by received day and registration status, and excluded hits are retained so
    they can be restored. An index holds hit counts per day and key. Each load uses it to look up
    keys added to or removed from the registry, and rewrites only the days that contain those keys
    or receive new hits. Only new hits are joined to the full registry; existing hits keep their
    status unless their key was added or removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = LoadLog(spark, path)
        self._loads = self._log.loads

    def read(self) -> DataFrame:
        """Read the clean hits as of the latest committed load."""
        return self._hits(
            f"{day_path}/is_registered=false"
            for day_path in self._day_folders().values()
        )

    def history(self) -> DataFrame:
        """Return the clean hit total and the removed and restored counts per load, site and day."""
        return self._loads.read_all(_HISTORY, "history")

    def catch_up(self, hits: DataFrame, known: DataFrame, run_date: date) -> None:
        """Apply the hits received between the previous run and this one as load ``YYYYMMDD``."""
        new_hits = hits.where(F.col("received_at") < midnight(run_date))
        if last_load_id := self._loads.latest():
            new_hits = new_hits.where(
                F.col("received_at") >= midnight(date.fromisoformat(str(last_load_id)))
            )
        self.apply(int(f"{run_date:%Y%m%d}"), new_hits, known)

    def apply(self, load_id: int, hits: DataFrame, known: DataFrame) -> None:
        """Add a load's hits and restate all earlier hits against the ``known`` keys."""
        if self._log.is_finished(load_id):
            return
        received_day = utc_date("received_at").alias("received_day")
        with scratch_scope(self.spark), self._loads.commit(load_id) as version:

            def write_and_reload(part: str, df: DataFrame) -> DataFrame:
                df.write.parquet(f"{version.path}/{part}")
                return self.spark.read.schema(df.schema).parquet(
                    f"{version.path}/{part}"
                )

            known = write_and_reload("known", known)
            hit_counts = hits.groupBy(
                "dataset", received_day, agent_key().alias("ua_key")
            )
            hit_counts = write_and_reload(
                "arrivals", hit_counts.agg(F.count("*").alias("n_hits"))
            )
            key_changes = materialize(self._flips(known))
            daily_changes = materialize(self._moves(hit_counts, known, key_changes))

            changed_days = {
                str(day)
                for (day,) in daily_changes.select("received_day").distinct().collect()
            }
            paths_by_day = self._day_folders()
            stale_paths = [
                paths_by_day[day] for day in sorted(changed_days & paths_by_day.keys())
            ]
            new_hits = mark_registered(hits, known, join=bulk_lookup).drop("ua_key")
            restated = self._flipped(stale_paths, key_changes).unionByName(new_hits)
            writer = restated.select("*", received_day).write.partitionBy(
                "received_day", "is_registered"
            )
            with configured(self.spark, _SMALL_TASKS):
                writer.parquet(f"{version.path}/hits")

            previous_totals = self._latest("history", _HISTORY).select(
                *_DAY, "n_clean_hits"
            )
            combined = previous_totals.unionByName(
                daily_changes, allowMissingColumns=True
            ).fillna(0)
            totals = (F.sum(name).alias(name) for name in combined.columns[len(_DAY) :])
            write_and_reload(
                "history",
                combined.groupBy(*_DAY)
                .agg(*totals)
                .withColumn("load_no", F.lit(load_id)),
            )

    def _flips(self, known: DataFrame) -> DataFrame:
        """Diff ``known`` against the latest load: ``change`` is -1 if added and 1 if removed."""
        combined = known.withColumn("change", F.lit(-1))
        combined = combined.union(
            self._latest("known", _KNOWN).withColumn("change", F.lit(1))
        )
        return (
            combined.groupBy("ua_key")
            .agg(F.sum("change").alias("change"))
            .where("change <> 0")
        )

    def _flipped(self, days: list[str], key_changes: DataFrame) -> DataFrame:
        """Read the given day partitions and update ``is_registered`` from ``key_changes``."""
        clean_hits = self._hits(f"{day_path}/is_registered=false" for day_path in days)
        excluded_hits = self._hits(
            f"{day_path}/is_registered=true" for day_path in days
        )
        existing = clean_hits.withColumn("was", F.lit(False))
        existing = existing.unionByName(excluded_hits.withColumn("was", F.lit(True)))
        existing = existing.withColumn("ua_key", agent_key())
        is_registered = F.coalesce(F.col("change") < 0, "was")
        updated = bulk_lookup(existing, key_changes, "ua_key").withColumn(
            "is_registered", is_registered
        )
        return updated.drop("was", "ua_key", "change")

    def _moves(
        self, hit_counts: DataFrame, known: DataFrame, key_changes: DataFrame
    ) -> DataFrame:
        """Count removed, restored and net added clean hits for each affected site and day."""
        restated_counts = lookup(
            self._loads.read_all(_ARRIVALS, "arrivals"),
            key_changes,
            "ua_key",
            how="inner",
        )
        combined = restated_counts.unionByName(
            mark_registered(hit_counts, known, "ua_key"), True
        )
        removed = sum_hits_where(F.col("change") < 0)
        restored = sum_hits_where(F.col("change") > 0)
        return combined.groupBy(*_DAY).agg(
            (sum_hits_where(~F.col("is_registered")) - removed + restored).alias(
                "n_clean_hits"
            ),
            removed.alias("n_removed"),
            restored.alias("n_restored"),
        )

    def _latest(self, part: str, schema: str) -> DataFrame:
        return self._loads.read(self._loads.versions()[-1:], schema, part)

    def _day_folders(self) -> dict[str, str]:
        """Map each day to the path of its most recently written partition."""
        folders = (
            f"{self._loads.path_of(load_id)}/hits" for load_id in self._loads.versions()
        )
        return {
            name.removeprefix("received_day="): f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(self.spark, folder)
            if name.startswith("received_day=")
        }

    def _hits(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(HIT_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(
            *(path for path in folders if files.exists(self.spark, path))
        )
