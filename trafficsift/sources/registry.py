"""Read and update the registry of known bot user agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficsift.functions.agents import agent_key
from trafficsift.sources.versions import VersionedFolder


def get_entry_field(name: str, namespace: str = "ns") -> Column:
    """Return an entry's nested ``user_agent``, ``bot_flag`` or ``category`` column."""
    return F.col(f"{namespace}.bot.{name}")


def registered_keys(entries: DataFrame, namespace: str = "ns") -> DataFrame:
    """Return the distinct, non-empty ``ua_key`` values of all entries, regardless of flag or age."""
    keys = entries.select(
        agent_key(get_entry_field("user_agent", namespace)).alias("ua_key")
    )
    return keys.where(F.col("ua_key") != "").distinct()


class Registry:
    """A writable registry backed by a versioned folder.

    Entries are stored in generations, and only the latest is read. Each generation is a full
    snapshot followed by appended batches, so neither appends nor rewrites modify files in use by
    concurrent readers. ``replace(entries())`` compacts the batches into a new snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, namespace: str = "ns"):
        self.spark = spark
        self.namespace = namespace
        self._generations = VersionedFolder(spark, path)
        self._schema: StructType | None = None

    @classmethod
    def seeded(cls, entries: DataFrame, path: str, namespace: str = "ns") -> Registry:
        """Open the registry at ``path``, seeding it with ``entries`` if it does not exist."""
        registry = cls(entries.sparkSession, path, namespace)
        if registry._generations.latest() is None:
            registry.replace(entries)
        return registry

    def entries(self) -> DataFrame:
        """Return all entries in their nested schema."""
        entries = self._batches().read_all(self._schema)
        self._schema = entries.schema
        return entries

    def keys(self) -> DataFrame:
        """Return the currently registered user agent keys."""
        return registered_keys(self.entries(), self.namespace)

    def additions(self) -> DataFrame:
        """Return the entries appended since the latest snapshot, as flat columns."""
        batches = self._batches()
        added_df = batches.read(batches.versions()[1:], self.entries().schema)
        flat_df = added_df.select(f"{self.namespace}.bot.*", "registered_at")
        return flat_df.select(agent_key().alias("ua_key"), "*")

    def replace(self, entries: DataFrame) -> None:
        """Atomically replace all entries with a new snapshot."""
        with self._generations.commit() as generation:
            VersionedFolder(self.spark, generation.path).write(entries, 0)
        self._schema = entries.schema

    def add(self, bots: DataFrame) -> None:
        """Append bots whose key is not yet registered. This operation is idempotent.

        ``bots`` must have ``user_agent``, ``category`` and ``registered_at``, with one row per key.
        """
        entries = self.entries()
        keyed_bots = bots.withColumn("ua_key", agent_key()).where(F.col("ua_key") != "")
        new_bots = keyed_bots.join(
            registered_keys(entries, self.namespace), "ua_key", "left_anti"
        )
        next_id = entries.agg(F.zeroifnull(F.max("entry_id")) + 1).scalar()
        bot_struct = F.struct("user_agent", F.lit(1).alias("bot_flag"), "category")
        new_entries = new_bots.select(
            (next_id + F.monotonically_increasing_id()).alias("entry_id"),
            F.struct(bot_struct.alias("bot")).alias(self.namespace),
            "registered_at",
        )
        with self._batches().commit() as batch:
            new_entries.write.parquet(batch.path)
            if (
                self.spark.read.schema(new_entries.schema)
                .parquet(f"{batch.path}/*.parquet")
                .isEmpty()
            ):
                batch.remove()

    def _batches(self) -> VersionedFolder:
        generation = self._generations.latest()
        if generation is None:
            raise FileNotFoundError(f"There is no registry at {self._generations.path}")
        return VersionedFolder(self.spark, self._generations.path_of(generation))
