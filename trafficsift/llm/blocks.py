"""Partition distinct texts into evenly sized blocks and count their hashes across the corpus.

A text has about as many shingles or anchors as it has words, too many for one row each. Each block
therefore pre-aggregates its hashes and packs them into one row per *target*, the hash range that
counts them. A hash is shuffled once per block, regardless of how many texts contain it.

The number of ranges equals the number of blocks. With millions of blocks, each row would hold a
single hash, and a common hash would be sent to its range millions of times. At that scale, blocks
are organized into *relay groups*, whose *relays* perform a second partial aggregation. This limits
each task's fan-in and fan-out to about the square root of the block count: roughly 5,000 at 100 TB.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.arrays import changes, flatten_bytes
from trafficsift.llm.columns import document_order, document_text, text_digest
from trafficsift.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
# Above this many blocks, a row sent directly to its range would hold only a few dozen hashes.
MAX_DIRECT_BLOCKS = 1 << 14

FrequencyLookup = Callable[[np.ndarray], np.ndarray]

_COUNTS = "target long, sender long, keys binary, counts binary"


@dataclass(frozen=True)
class RelayGroups:
    """Groups of ``size`` consecutive blocks that share ``size`` relays, one per hash partition."""

    size: int

    def relays(self, block: int, partitions: np.ndarray) -> np.ndarray:
        """Return the block's relay ids for the given partitions, which must be below ``size``."""
        return block - block % self.size + partitions


@dataclass(frozen=True)
class TextBlocks:
    """One row per distinct ``text``, with ``block``, ``digest``, ``n_copies`` and ``first_id``."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        """Deduplicate and materialize the texts, then hash-partition them into blocks."""
        texts = docs.select(document_text().alias("text"), document_order().alias("id"))
        texts = texts.groupBy("text").agg(
            F.min("id").alias("first_id"), F.count("*").alias("n_copies")
        )
        texts = materialize(texts.withColumn("n_bytes", F.octet_length("text")))
        n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 1
        n_blocks = math.ceil(n_bytes / block_bytes)
        block = F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block")
        digest = text_digest().alias("digest")
        return cls(
            texts.select(block, digest, "first_id", "n_copies", "text"), n_blocks
        )

    @property
    def teams(self) -> RelayGroups | None:
        """The relay groups, or ``None`` if there are few enough blocks to shuffle directly."""
        if self.n_blocks <= MAX_DIRECT_BLOCKS:
            return None
        return RelayGroups(math.isqrt(self.n_blocks - 1) + 1)

    def with_frequencies(
        self,
        extract_hashes: Callable[[pa.Table], np.ndarray],
        process_block: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_block`` to each block, with a lookup of how many texts contain a hash.

        ``extract_hashes`` returns a block's 64-bit hashes, each at most once per text. Hashes are
        keyed by their range and low 32 bits, so rare collisions can inflate a count. Counts are
        never underestimated and are consistent across blocks.
        """
        n_ranges = self.n_blocks
        counter = _RelayedCounter(self.teams) if self.teams else _DirectCounter()

        def to_slots(hashes: np.ndarray) -> np.ndarray:
            return (((hashes >> 32) * n_ranges) >> 32 << 32 | hashes & 0xFFFFFFFF).view(
                np.int64
            )

        def build_requests(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                to_slots(extract_hashes(block)), return_counts=True
            )
            return counter.ask(block["block"][0].as_py(), slots, counts)

        def apply_frequencies(block: pa.Table, responses: pa.Table) -> pa.Table:
            lookup_counts = _build_frequency_lookup(responses, counter)
            return process_block(block, lambda hashes: lookup_counts(to_slots(hashes)))

        responses = counter.answer(
            self.rows.groupBy("block").applyInArrow(build_requests, _COUNTS)
        )
        blocks = self.rows.groupBy("block").cogroup(responses.groupBy("target"))
        return blocks.applyInArrow(apply_frequencies, schema)


class _DirectCounter:
    """Single-stage counter.

    A *slot* packs a range id into the high bits and a key into the low 32 bits. Only the key is
    included in the shuffled payload.
    """

    def ask(self, sender: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        return pack(
            slots >> 32,
            sender,
            keys=slots.astype(np.uint32),
            counts=_clip_to_uint32(counts),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        def aggregate_counts(range_requests: pa.Table) -> pa.Table:
            keys = unpack(range_requests, "keys", np.uint32)
            _, totals, inverse = _sum_counts_by_key(range_requests, keys)
            return _build_count_responses(range_requests, keys, totals[inverse])

        return requests.groupBy("target").applyInArrow(aggregate_counts, _COUNTS)

    def slots(self, rows: pa.Table) -> np.ndarray:
        return unpack_senders(rows, "keys", np.uint32) << 32 | unpack(
            rows, "keys", np.uint32
        )


@dataclass(frozen=True)
class _RelayedCounter:
    """Two-stage counter: each relay merges and forwards its group's requests for one partition."""

    teams: RelayGroups

    def ask(self, sender: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        relays = self.teams.relays(sender, (slots >> 32) // self.teams.size)
        return pack(relays, sender, keys=slots, counts=_clip_to_uint32(counts))

    def answer(self, requests: DataFrame) -> DataFrame:
        direct = _DirectCounter()

        def forward_requests(rows: pa.Table) -> pa.Table:
            slots, totals, _ = _sum_counts_by_key(rows, self.slots(rows))
            return direct.ask(rows["target"][0].as_py(), slots, totals)

        def forward_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            slots = self.slots(rows)
            return _build_count_responses(
                rows, slots, _build_frequency_lookup(responses, direct)(slots)
            )

        relays = materialize(requests).groupBy("target")
        responses = direct.answer(relays.applyInArrow(forward_requests, _COUNTS))
        return relays.cogroup(responses.groupBy("target")).applyInArrow(
            forward_responses, _COUNTS
        )

    def slots(self, rows: pa.Table) -> np.ndarray:
        return unpack(rows, "keys", np.int64)


def _clip_to_uint32(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 2**32 - 1).astype(np.uint32)


def _sum_counts_by_key(
    requests: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total counts and the inverse indices of the input keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse, unpack(requests, "counts", np.uint32)),
        inverse,
    )


def _build_count_responses(
    requests: pa.Table, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Pack the totals requested by each sender, omitting keys that occur only once."""
    is_repeated = totals > 1
    requesters = unpack_senders(requests, "keys", keys.dtype)[is_repeated]
    responder = requests["target"][0].as_py()
    return pack(
        requesters,
        responder,
        keys=keys[is_repeated],
        counts=_clip_to_uint32(totals[is_repeated]),
    )


def _build_frequency_lookup(
    responses: pa.Table, counter: _DirectCounter | _RelayedCounter
) -> FrequencyLookup:
    """Build a slot-to-count lookup from the responses to one sender. Missing slots default to 1."""
    responses = responses.sort_by("sender")
    slots = np.append(counter.slots(responses), np.iinfo(np.int64).max)
    counts = np.append(unpack(responses, "counts", np.uint32), 1)

    def lookup_counts(query_slots: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(slots, query_slots)
        return np.where(slots[indices] == query_slots, counts[indices], 1)

    return lookup_counts


def pack(targets: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Pack the fields into binary columns, one row per target, preserving the order of values."""
    order = np.argsort(targets, kind="stable")
    starts = np.flatnonzero(changes(targets[order]))
    columns = {
        "target": pa.array(targets[order[starts]], pa.int64()),
        "sender": np.full(len(starts), sender, np.int64),
    }
    for name, values in fields.items():
        offsets = pa.array(np.append(starts, len(order)) * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values[order].tobytes())]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.table(columns)


def unpack(rows: pa.Table, field: str, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Return a field's values from all packed rows as a flat array."""
    return flatten_bytes(rows[field])[0].view(dtype)


def unpack_senders(
    rows: pa.Table, field: str, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Return the sender of each value returned by :func:`unpack`."""
    sizes = np.diff(flatten_bytes(rows[field])[1]) // np.dtype(dtype).itemsize
    return np.repeat(rows["sender"].to_numpy(), sizes)
