"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.names import quoted
from trafficsift.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

Join = Callable[..., DataFrame]

_KEY_HASH = "_key_hash"


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key. Key types must match exactly.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if no other operator relies on the join's shuffles. Adding
    a key hash to the join keys prevents upstream and downstream aggregations from sharing them.
    It also lets the sort compare integers instead of long user agents with common prefixes.
    """
    key_hash = F.xxhash64(*keys)
    hashed_rows, hashed_table = (
        df.withColumn(_KEY_HASH, key_hash) for df in (rows, table)
    )
    joined = hashed_rows.join(hashed_table, [_KEY_HASH, *keys], how)
    ordered_columns = dict.fromkeys([*rows.columns, *joined.columns])
    return joined.selectExpr(
        *(quoted(name) for name in ordered_columns if name != _KEY_HASH)
    )


def bulk_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` on a string key for stored data too large to shuffle, such as all hits.

    The table should hold only keys and a few small columns. It is broadcast in full if its keys
    fit within :data:`MAX_BROADCAST_BYTES`. Otherwise only frequent keys are broadcast: those whose
    fraction of the rows is at least their fraction of that limit, so their total size always fits.
    Only rows with rare keys are shuffled, and those are not skewed. This costs an extra pass over
    the keys and a second scan.
    """
    if estimate_key_table_bytes(table.select(key)) <= MAX_BROADCAST_BYTES:
        return lookup(rows, F.broadcast(table), key, how=how)

    key_counts = materialize(rows.groupBy(F.col(key).alias("_frequent")).count())
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 1
    should_broadcast = (
        F.col("count") / n_rows
        >= _estimate_key_bytes("_frequent") / MAX_BROADCAST_BYTES
    )
    frequent_keys = F.broadcast(key_counts.where(should_broadcast).select("_frequent"))
    is_frequent = F.col(key).eqNullSafe(F.col("_frequent"))

    frequent_rows, frequent_table = (
        df.join(frequent_keys, is_frequent, "left_semi") for df in (rows, table)
    )
    rare_rows = rows.join(frequent_keys, is_frequent, "left_anti")
    broadcast_joined = lookup(frequent_rows, F.broadcast(frequent_table), key, how=how)
    return broadcast_joined.unionByName(lookup(rare_rows, table, key, how=how))


def estimate_key_table_bytes(keys: DataFrame) -> int:
    """Estimate the in-memory size of a table with one string column before broadcasting it."""
    return (
        keys.dropna().agg(F.sum(_estimate_key_bytes(keys.columns[0]))).first()[0] or 0
    )


def _estimate_key_bytes(key: str) -> Column:
    return F.zeroifnull(F.octet_length(key)) + 32
