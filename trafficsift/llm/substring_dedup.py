"""Remove substrings that occur in an earlier document, using a depth-limited suffix sort.

Suffixes are sorted only by their first ``length`` bytes, their *window*, using a most significant
digit (MSD) radix sort. The groups that are still tied after the last pass are exactly the duplicate
windows; hashes are used only for partitioning.

A window's *anchor* is its minimizer: the smallest hash among its shorter substrings. Equal windows
have equal anchors, so suffixes are partitioned by anchor, and those whose anchor occurs in only one
text need no sorting. Adjacent suffixes usually share an anchor and are shuffled as one *run*.

To limit skew, the windows of hot anchors are partitioned individually. When blocks form relay
groups, these windows first go through a *pre-sort* within their group, and only those with no
duplicate under a smaller id are forwarded to the final sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    distinct_per_list,
    flatten_bytes,
    hash_strings,
    to_list_array,
    concat_ranges,
    mix64,
)
from trafficsift.llm.blocks import (
    BLOCK_BYTES,
    FrequencyLookup,
    RelayGroups,
    TextBlocks,
    pack,
    unpack_senders,
    unpack,
)
from trafficsift.llm.columns import enrich_by_digest, document_order, document_text, let
from trafficsift.llm.workspace import workspace

_DIGIT_BYTES = 8
_HASH_STEP = 1 << 15
_SORTS_PER_BLOCK = 2

_PACKED_SCHEMA = "target long, sender long, records binary"
_SPANS_SCHEMA = "key binary, first_id long, n_copies long, spans array<struct<start: long, end: long>>"
# Sentinel targets for a block's metadata rows (texts and run occurrences), which bypass the sort.
_TEXTS, _PLACES = -1, -2
_TEXT_DTYPE = np.dtype([("digest", "V32"), ("first_id", "i8"), ("n_copies", "i8")])
_OCCURRENCE_DTYPE = np.dtype(
    [("run", "i4"), ("text", "i4"), ("start", "i4"), ("lost", "u4")]
)
_DUPLICATE_MASK_DTYPE = np.dtype([("run", "i4"), ("lost", "u4")])


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    hot_texts: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller id.

    Windows are compared on the UTF-8 bytes of the original input. Adds ``n_bytes``,
    ``removed_spans`` (maximal removed byte ranges, end exclusive) and ``kept`` (the remaining
    bytes). A span may split a multi-byte character. Windows whose anchor occurs in more than
    ``hot_texts`` texts are partitioned individually; like ``block_bytes``, this only affects
    performance.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Duplicates
    within a document, or between rows with the same id, are retained. Null ids sort last.
    """
    if length < 1:
        raise ValueError("length must be positive")
    windows = _WindowSizes(length)
    with workspace(docs.sparkSession) as persist:
        runs, partitions = _materialise_runs(docs, windows, hot_texts, block_bytes)
        duplicate_masks = _compute_duplicate_masks(runs, windows, partitions)
        metadata = runs.where(F.col("target") < 0).toDF("kind", "block", "records")
        blocks = metadata.groupBy("block").cogroup(duplicate_masks.groupBy("target"))
        texts = persist(
            blocks.applyInArrow(
                lambda meta, masks: _merge_duplicate_spans(meta, masks, length),
                _SPANS_SCHEMA,
            )
        )

    def build_columns(text: Column) -> dict[str, Column]:
        n_bytes = F.octet_length(document_text()).cast("long")
        full_span = F.array(
            F.struct(F.lit(0).cast("long").alias("start"), n_bytes.alias("end"))
        )
        is_duplicate = (document_order() > text["first_id"]) & (n_bytes >= length)
        spans = F.when(is_duplicate, full_span).otherwise(text["spans"])
        return {
            "n_bytes": n_bytes,
            "removed_spans": spans,
            "kept": let(spans, _remove_spans),
        }

    return enrich_by_digest(docs, texts, build_columns)


def find_equal_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes and return those with a duplicate window.

    Returns their indices into ``starts`` in sorted order, and a mask marking each group's start.
    Each radix pass sorts the groups by their next digit and drops singletons.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1)
    order = np.arange(len(starts))
    is_group_start = order == 0
    for depth in range(0, length, _DIGIT_BYTES):
        excess_bits = 8 * max(depth + _DIGIT_BYTES - length, 0)
        digits = digit_at[starts[order] + depth].astype(np.uint64) >> excess_bits
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(order) + 1, bool)
        needs_sort[group_ids[changes(digits) & ~is_group_start]] = True
        idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = idx[
            (
                np.lexsort((digits[idx], group_ids[idx]))
                if depth
                else np.argsort(digits[idx])
            )
        ]
        order[idx], digits[idx] = order[sorted_idx], digits[sorted_idx]
        is_group_start |= changes(digits)
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        order = order[has_match]
        is_group_start = is_group_start[has_match]
    return order, is_group_start


@dataclass(frozen=True)
class _WindowSizes:
    """Sizes derived from the window length."""

    length: int

    @property
    def per_run(self) -> int:
        """The number of anchor candidates per window, which is also the maximum windows per run."""
        return min(self.length * 3 // 8 + 1, 32)

    @property
    def run_bytes(self) -> int:
        return self.length + self.per_run - 1

    @property
    def record(self) -> np.dtype:
        """The shuffle record dtype for a run, or for a slice of one starting at window ``offset``."""
        content_fields = [("bytes", f"V{self.run_bytes}"), ("n_windows", "u1")]
        return np.dtype(
            [*content_fields, ("run", "i4"), ("offset", "u1"), ("first_id", "i8")]
        )

    def anchored(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Group each text's consecutive windows by anchor; return starts, window counts, anchors."""
        n_starts = max(len(data) - self.length + 1, 0)
        anchors = np.empty(n_starts, np.uint64)
        for pos in range(0, n_starts, _HASH_STEP):
            chunk = data[pos : pos + _HASH_STEP + self.length - 1].astype(np.uint64)
            hashes = _sliding_reduce(
                chunk + 1, self.length - self.per_run + 1, _combine_hashes
            )
            anchors[pos : pos + _HASH_STEP] = _sliding_reduce(
                hashes * GOLDEN_RATIO_64, self.per_run, np.minimum
            )
        limits = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        split_points = np.concatenate([bounds, limits])
        is_group_start = changes(anchors)
        is_group_start[split_points[split_points < n_starts]] = True
        starts = np.flatnonzero(is_group_start)
        sizes = np.diff(starts, append=n_starts)
        in_bounds = starts < limits[np.searchsorted(bounds, starts, "right") - 1]
        return starts[in_bounds], sizes[in_bounds], mix64(anchors[starts[in_bounds]])


@dataclass(frozen=True)
class _SortPartitions:
    """Target partitions for runs: ``n_finals`` final sorts shared by all blocks, then pre-sorts."""

    n_finals: int
    teams: RelayGroups | None

    def finals(self, keys: np.ndarray) -> np.ndarray:
        return (keys % self.n_finals).view(np.int64)

    def first_targets(
        self, block_id: int, keys: np.ndarray, is_hot: np.ndarray
    ) -> np.ndarray:
        if not self.teams:
            return self.finals(keys)
        presort_ids = self.teams.relays(
            block_id, (keys % self.teams.size).view(np.int64)
        )
        return np.where(is_hot, self.n_finals + presort_ids, self.finals(keys))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left * GOLDEN_RATIO_64
    return (left ^ (left >> 32)) + right


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _materialise_runs(
    docs: DataFrame, windows: _WindowSizes, hot_texts: int, block_bytes: int
) -> tuple[DataFrame, _SortPartitions]:
    def extract_anchors(block: pa.Table) -> np.ndarray:
        data, bounds = flatten_bytes(block["text"])
        starts, _, anchors = windows.anchored(data, bounds)
        return distinct_per_list(anchors, np.searchsorted(starts, bounds))[0]

    with workspace(docs.sparkSession) as persist:
        blocks = TextBlocks.of(docs, block_bytes)
        partitions = _SortPartitions(blocks.n_blocks * _SORTS_PER_BLOCK, blocks.teams)

        def partition_block(block: pa.Table, frequency: FrequencyLookup) -> pa.Table:
            return _partition_runs(block, frequency, windows, hot_texts, partitions)

        # Runs overlap, which makes this the largest table by far.
        return (
            persist(
                blocks.with_frequencies(
                    extract_anchors, partition_block, _PACKED_SCHEMA
                ),
                compression="zstd",
            ),
            partitions,
        )


def _partition_runs(
    block: pa.Table,
    frequency: FrequencyLookup,
    windows: _WindowSizes,
    hot_texts: int,
    partitions: _SortPartitions,
) -> pa.Table:
    """Deduplicate a block's runs, assign them to sort partitions and record their occurrences."""
    data, bounds = flatten_bytes(block["text"])
    ids = block["first_id"].to_numpy()
    starts, sizes, anchors = windows.anchored(data, bounds)
    shared = np.flatnonzero(frequency(anchors) > 1)
    parents, offsets, sizes = _split_ranges(sizes[shared], windows.per_run)
    starts = starts[shared][parents] + offsets
    anchors = anchors[shared][parents]
    text_idx = np.searchsorted(bounds, starts, "right") - 1

    padded = np.concatenate([data, np.zeros(windows.run_bytes, np.uint8)])
    records = _build_run_records(padded, starts, sizes, windows)
    id_order = np.argsort(ids[text_idx], kind="stable")
    first_idx, run_ids = _deduplicate_records(records, id_order)
    # A run that also occurs under a smaller id in this block is a full duplicate, whatever the sort finds.
    masks = np.where(
        ids[text_idx] > ids[text_idx[first_idx]][run_ids], (1 << sizes) - 1, 0
    )
    occurrences = np.rec.fromarrays(
        [run_ids, text_idx, starts - bounds[text_idx], masks], dtype=_OCCURRENCE_DTYPE
    )

    is_hot = frequency(anchors[first_idx]) > hot_texts
    runs, offsets, sizes = _split_ranges(
        sizes[first_idx], np.where(is_hot, 1, windows.per_run)
    )
    records = _build_run_records(
        padded, starts[first_idx][runs] + offsets, sizes, windows
    )
    partition_keys = anchors[first_idx][runs]
    partition_keys[is_hot[runs]] = hash_strings(_to_binary_array(records[is_hot[runs]]))
    records["run"], records["offset"] = runs, offsets
    records["first_id"] = ids[text_idx[first_idx]][runs]

    block_id = block["block"][0].as_py()
    digests = flatten_bytes(block["digest"])[0].view("V32")
    text_records = np.rec.fromarrays(
        [digests, ids, block["n_copies"].to_numpy()], dtype=_TEXT_DTYPE
    )
    packed_tables = [
        pack(
            partitions.first_targets(block_id, partition_keys, is_hot[runs]),
            block_id,
            records=records,
        ),
        pack(np.full(len(occurrences), _PLACES), block_id, records=occurrences),
        pack(np.full(len(text_records), _TEXTS), block_id, records=text_records),
    ]
    return pa.concat_tables(packed_tables)


def _split_ranges(
    sizes: np.ndarray, max_size: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``max_size`` windows; return parents, offsets and sizes."""
    max_size = np.broadcast_to(max_size, sizes.shape)
    n_chunks = -(-sizes // max_size)
    parents = np.repeat(np.arange(len(sizes)), n_chunks)
    offsets = concat_ranges(np.zeros_like(sizes), n_chunks) * max_size[parents]
    return parents, offsets, np.minimum(sizes[parents] - offsets, max_size[parents])


def _build_run_records(
    padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray, windows: _WindowSizes
) -> np.ndarray:
    content = sliding_window_view(padded, windows.run_bytes)[starts]
    content[:, windows.length :] *= np.arange(1, windows.per_run) < sizes[:, None]
    records = np.zeros(len(starts), windows.record)
    records["bytes"], records["n_windows"] = (
        content.view(windows.record["bytes"])[:, 0],
        sizes,
    )
    return records


def _to_binary_array(records: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(records.itemsize), len(records), buffers)


def _deduplicate_records(
    records: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct record's first occurrence under ``order``, and all dictionary codes."""
    codes = _to_binary_array(records).dictionary_encode().indices.to_numpy()
    return order[np.unique(codes[order], return_index=True)[1]], codes


def _compute_duplicate_masks(
    runs: DataFrame, windows: _WindowSizes, partitions: _SortPartitions
) -> DataFrame:
    """Compute each block's duplicate bitmasks. A duplicate is flagged in its pre-sort or final sort."""
    candidates = runs.where(F.col("target") >= 0)
    if partitions.teams:
        presort_groups = runs.where(F.col("target") >= partitions.n_finals).groupBy(
            "target"
        )
        forwarded = presort_groups.applyInArrow(
            lambda rows: _route_to_final_sorts(rows, windows, partitions),
            _PACKED_SCHEMA,
        )
        candidates = candidates.unionByName(forwarded)
    return candidates.groupBy("target").applyInArrow(
        lambda rows: _report_duplicate_windows(rows, windows), _PACKED_SCHEMA
    )


def _flag_duplicate_windows(records: np.ndarray, length: int) -> np.ndarray:
    """Suffix-sort the runs and return a bitmask per run of windows also found under a smaller id."""
    starts = concat_ranges(
        np.arange(len(records)) * records.itemsize, records["n_windows"]
    )
    order, is_group_start = find_equal_windows(records.view(np.uint8), starts, length)
    runs, offsets = np.divmod(starts[order], records.itemsize)
    ids = records["first_id"][runs]
    is_duplicate = (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    masks = np.zeros(len(records), np.int64)
    np.add.at(masks, runs[is_duplicate], 1 << offsets[is_duplicate])
    return masks


def _route_to_final_sorts(
    rows: pa.Table, windows: _WindowSizes, partitions: _SortPartitions
) -> pa.Table:
    """Forward a pre-sort's unflagged windows to their final sorts, preserving the sender block."""
    records = unpack(rows, "records", windows.record)
    is_earliest = _flag_duplicate_windows(records, windows.length) == 0
    return pa.table(
        {
            "target": partitions.finals(
                hash_strings(_to_binary_array(records["bytes"][is_earliest]))
            ),
            "sender": unpack_senders(rows, "records", windows.record)[is_earliest],
            "records": _to_binary_array(records[is_earliest]).cast(pa.binary()),
        }
    )


def _report_duplicate_windows(rows: pa.Table, windows: _WindowSizes) -> pa.Table:
    """Return one sort partition's duplicate bitmasks, keyed by source block."""
    records = unpack(rows, "records", windows.record)
    masks = _flag_duplicate_windows(records, windows.length)
    mask_records = np.rec.fromarrays(
        [records["run"], masks << records["offset"]], dtype=_DUPLICATE_MASK_DTYPE
    )
    block_ids = unpack_senders(rows, "records", windows.record)
    return pack(
        block_ids[masks > 0], rows["target"][0].as_py(), records=mask_records[masks > 0]
    )


def _merge_duplicate_spans(
    metadata: pa.Table, duplicate_masks: pa.Table, length: int
) -> pa.Table:
    """Apply run bitmasks to all occurrences and merge each text's duplicate windows into spans."""
    kinds = metadata["kind"].to_numpy()
    text_records = unpack(metadata.filter(kinds == _TEXTS), "records", _TEXT_DTYPE)
    occurrences = unpack(
        metadata.filter(kinds == _PLACES), "records", _OCCURRENCE_DTYPE
    )
    mask_records = unpack(duplicate_masks, "records", _DUPLICATE_MASK_DTYPE)
    run_masks = np.zeros(len(occurrences), np.uint32)
    np.add.at(run_masks, mask_records["run"], mask_records["lost"])
    masks = occurrences["lost"] | run_masks[occurrences["run"]]

    idx, offsets = (
        np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(-1, 32).nonzero()
    )
    text_idx = occurrences["text"][idx]
    starts = occurrences["start"][idx] + offsets
    is_span_start = changes(text_idx) | (np.diff(starts, prepend=0) > length)
    ends = starts[np.roll(is_span_start, -1)] + length
    spans = pa.StructArray.from_arrays([starts[is_span_start], ends], ["start", "end"])
    return pa.table(
        {
            "key": pa.array(text_records["digest"].tolist(), pa.binary()),
            "first_id": text_records["first_id"].copy(),
            "n_copies": text_records["n_copies"].copy(),
            "spans": to_list_array(
                spans,
                np.searchsorted(
                    text_idx[is_span_start], np.arange(len(text_records) + 1)
                ),
            ),
        }
    )


def _remove_spans(spans: Column) -> Column:
    """Return the document's bytes with ``spans`` removed."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.octet_length(data).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(document_text().cast("binary"), extract_gaps), "").cast(
        "binary"
    )
