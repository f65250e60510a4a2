"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A *slice* is a bitmap with one bit of one attribute for every row. A query's scores are themselves
computed as slices, by adding shifted attribute slices with full adders, 64 rows per machine word.
The top k rows are then selected by scanning from the most to the least significant slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.llm.workspace import workspace
from trafficsift.sources.scratch import materialize

_MAX_QUANTIZED_VALUE = float(2**61)
_INT64_INFO = np.iinfo(np.int64)
_BLOCK_SCHEMA = "block int, ids binary, lows binary, n_slices int, slices binary"
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


@dataclass(frozen=True)
class BitSlicedIndex:
    """A materialized index with one row of bit slices for each of ``n_blocks`` vector blocks."""

    blocks: DataFrame
    n_blocks: int
    scale: float


def build_index(
    vectors: DataFrame, scale: float = 256, block_values: int = 1 << 20
) -> BitSlicedIndex:
    """Index each ``embedding`` by ``vec_id``, quantizing its components to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, and the rest
    are deduplicated. Quantized values are clamped to a magnitude of 2**61.
    """
    with workspace(vectors.sparkSession) as save_result:
        quantized_df = materialize(_quantize_vectors(vectors, scale))
        n_values = quantized_df.agg(F.count("*") * F.max(F.size("levels") + 1)).first()[
            0
        ]
        n_blocks = math.ceil((n_values or 1) / block_values)
        blocks = quantized_df.withColumn("block", _hash_bucket(n_blocks)).groupBy(
            "block"
        )
        return BitSlicedIndex(
            save_result(blocks.applyInArrow(_encode_block, _BLOCK_SCHEMA)),
            n_blocks,
            scale,
        )


def search(
    index: BitSlicedIndex, queries: DataFrame, k: int = 5, batch_queries: int = 256
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id, rank, vec_id, score``.

    Queries are preprocessed as in :func:`build_index` and never match their own id. Ties go to
    the smaller id. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Queries that share an id are ranked together. Every query batch is paired with every index
    block through a shuffle join, so neither side is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(_quantize_vectors(queries, index.scale))
    n_batches = math.ceil((queries.count() or 1) / batch_queries)
    batches = queries.groupBy(_hash_bucket(n_batches).alias("batch"))
    batches = batches.agg(F.collect_list(F.struct("vec_id", "levels")).alias("queries"))

    n_partitions = min(n_batches * index.n_blocks, 100_000)

    def replicate_rows(rows: DataFrame, key: str, n_copies: int) -> DataFrame:
        replicated_df = rows.withColumn(
            key, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return replicated_df.repartition(n_partitions, "block", "batch")

    def search_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (row.as_py() for batch in tiles for row in batch.to_struct_array()):
            block = _IndexBlock(tile)
            matches = [
                match for query in tile["queries"] for match in block.best(k=k, **query)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, pa.struct(_RESULT_SCHEMA))
            )

    blocks = replicate_rows(index.blocks, "batch", n_batches).hint("merge")
    tiles = blocks.join(
        replicate_rows(batches, "block", index.n_blocks), ["block", "batch"]
    )
    candidates_df = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    def quantize(x: Column) -> Column:
        max_value = F.lit(_MAX_QUANTIZED_VALUE)
        return F.floor(F.greatest(F.least(x * scale, max_value), -max_value))

    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    levels = F.transform(vector, quantize).alias("levels")
    return valid_df.select(F.col("vec_id").cast("long"), levels).distinct()


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "levels"), F.lit(n_buckets)).cast("int")


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(np.uint64)


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _encode_block(rows: pa.Table) -> pa.Table:
    """Sort rows by id and bit-slice each attribute's offset from its minimum value."""
    rows = rows.sort_by("vec_id")
    vectors = rows["levels"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    levels = np.zeros((len(rows), lengths.max()), np.int64)
    levels[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    min_values = levels.min(axis=0)
    deltas = np.ascontiguousarray((levels - min_values).T)
    n_slices = int(deltas.max(initial=0)).bit_length()
    block = {
        "block": rows["block"][:1],
        "ids": [rows["vec_id"].to_numpy().tobytes()],
        "lows": [min_values.tobytes()],
        "n_slices": pa.array([n_slices], pa.int32()),
        "slices": [
            b"".join(
                _pack_bitmaps(deltas & (1 << n) > 0).tobytes() for n in range(n_slices)
            )
        ],
    }
    return pa.table(block)


class _IndexBlock:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.lows = np.frombuffer(row["lows"], np.int64).tolist()
        shape = (row["n_slices"], len(self.lows), math.ceil(len(self.ids) / 64))
        slices = np.frombuffer(row["slices"], np.uint64).reshape(shape)
        # Adding the complement is equivalent to subtracting the attribute, up to a constant.
        self.slices = np.concatenate([slices, ~slices], axis=1)

    def best(
        self, vec_id: int, levels: list[int], k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the block's top ``k`` matches for one query as ``(query_id, vec_id, score)``."""
        weights = levels[: len(self.lows)]
        score_slices = self._weighted_sum(np.array(weights, np.int64))
        max_delta = (1 << len(self.slices)) - 1
        offset = sum(
            w * (minimum + max_delta * (w < 0))
            for w, minimum in zip(weights, self.lows)
        )
        for row in _top_k_indices(
            score_slices, _pack_bitmaps(self.ids != vec_id), k
        ).tolist():
            bits = np.packbits(
                score_slices[:, row >> 6] >> (row & 63) & 1, bitorder="little"
            )
            score = int.from_bytes(bits.tobytes(), "little") + offset
            yield vec_id, int(self.ids[row]), min(
                max(score, _INT64_INFO.min), _INT64_INFO.max
            )

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the bit slices of all rows' scores, least significant first."""
        n_slices, _, n_words = self.slices.shape
        attributes = np.arange(len(weights)) + len(self.lows) * (weights < 0)
        magnitudes = np.abs(weights)
        n_shifts = int(magnitudes.max(initial=0)).bit_length()
        attrs_by_shift = [
            attributes[magnitudes & (1 << shift) > 0] for shift in range(n_shifts)
        ]
        score_slices, carries = [], []
        while True:
            bit_position = len(score_slices)
            terms = carries + [
                self.slices[bit_position - shift][attrs]
                for shift, attrs in enumerate(attrs_by_shift)
                if 0 <= bit_position - shift < n_slices
            ]
            if not terms:
                return np.array(score_slices, np.uint64).reshape(-1, n_words)
            sum_slice, carries = _carry_save_add(np.concatenate(terms))
            score_slices.append(sum_slice)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add one bit position's bitmaps, three at a time, and return the sum slice and carries."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _top_k_indices(
    score_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` rows in ``candidates``, breaking ties by position."""
    selected = np.zeros_like(candidates)
    for bitmap in score_slices[::-1]:
        tentative = selected | candidates & bitmap
        if np.bitwise_count(tentative).sum() > k:
            candidates = candidates & bitmap
        else:
            selected = tentative
            candidates = candidates & ~bitmap
    return np.concatenate([_set_bit_indices(selected), _set_bit_indices(candidates)])[
        :k
    ]
