"""Count tokens per document section, consistently with the document's total token count.

Encoding sections separately produces different tokens than a model would see. Instead, each
document is encoded once, its tokens are mapped to character spans, and the spans are
interval-joined to the sections. Both sides of the join are in one row, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.arrays import (
    sizes_to_offsets,
    changes,
    to_list_array,
    parent_indices,
    list_sums,
    iter_chunks,
    concat_ranges,
)
from trafficsift.llm.columns import document_text, unique_column_name

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SENTENCE_END = r"[.!?\n](?:(?<=\n)\s*|\s+)"
ATTRIBUTION_RULES = ("most", "first", "last")

_CHUNK_BYTES = 256 << 10
_SECTION_TYPE = "struct<name: string, start: long, end: long>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


def count_tokens(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    sections: Column | str = SENTENCE_END,
    rule: str = "most",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the total ``n_tokens`` and a ``sections`` array with ``n_tokens`` per section.

    ``ranks`` is a byte-level BPE vocabulary. ``sections`` is an array of ``name, start, end`` with
    end-exclusive code point offsets, as returned by :func:`concat_fields`. It may also be a regular
    expression, in which case the text is split into unnamed sections after each match.

    Tokens that overlap several sections are counted in ``n_crossing`` and assigned by ``rule`` to
    the section containing ``most`` of their characters, or their ``first`` or ``last`` covered
    character. Ties go to the section listed first. The section counts plus ``n_outside``, the
    number of tokens that overlap no section, sum to the total.

    Null and empty texts have no tokens, and a null sections array is treated as empty. Sections
    are clipped to the text, and a section with a null bound is empty. Each row is counted
    independently, and special tokens are encoded as plain text.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    delimiter = re.compile(sections) if isinstance(sections, str) else None

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _SpanEncoder(broadcast_ranks.value, split_pattern)
        for batch, section_lists in batches:
            for texts in (
                chunk.to_pylist() for chunk in iter_chunks(batch, _CHUNK_BYTES)
            ):
                chunk_sections = section_lists[: len(texts)]
                section_lists = section_lists[len(texts) :]
                yield _attribute_tokens(
                    encoder,
                    texts,
                    (
                        _split_into_sections(texts, delimiter)
                        if delimiter
                        else chunk_sections
                    ),
                    rule,
                )

    temp_col = unique_column_name(docs, "counts")
    sections_col = F.coalesce(
        (F.lit(None) if delimiter else sections).cast(f"array<{_SECTION_TYPE}>"),
        F.array(),
    )
    counts_df = docs.withColumn(
        temp_col, count_udf(F.make_valid_utf8(document_text()), sections_col)
    )
    fields = counts_df.schema[temp_col].dataType.names
    return counts_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, treating nulls as empty strings."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(F.struct(F.lit(field), start, end))
        start = end + len(separator)
    return F.concat_ws(separator, *values), F.array(
        *(s.cast(_SECTION_TYPE) for s in sections)
    )


class _SpanEncoder:
    """Tokenizer that maps each token to the characters it fully or partially covers."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self._ranks = ranks
        self._split_pattern = split_pattern
        self._encoding = _encoding(ranks, split_pattern)
        self._n_begun, self._continues = np.zeros(
            (2, max(ranks.values()) + 1), np.int64
        )
        ids = list(ranks.values())
        continuation_bytes = bytes(range(0x80, 0xC0))
        self._n_begun[ids] = [
            len(token.translate(None, continuation_bytes)) for token in ranks
        ]
        self._continues[ids] = [token[0] in continuation_bytes for token in ranks]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends in the concatenated texts, and per-text token offsets."""
        encoded = [self._encode(text) for text in texts]
        tokens = np.concatenate(encoded)
        char_offsets = sizes_to_offsets(self._n_begun[tokens])
        token_offsets = sizes_to_offsets(np.array([len(ids) for ids in encoded]))
        return (
            char_offsets[:-1] - self._continues[tokens],
            char_offsets[1:],
            token_offsets,
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer fails on a million consecutive whitespace characters.
            piece_encoding = _encoding(self._ranks, r"(?s).+")
            pieces = (match[0] for match in regex.finditer(self._split_pattern, text))
            return np.fromiter(
                chain.from_iterable(map(piece_encoding.encode_ordinary, pieces)),
                np.uint32,
            )


def _encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _split_into_sections(texts: list[str], delimiter: re.Pattern) -> pa.ListArray:
    starts, ends, offsets = [], [], [0]
    for text in texts:
        boundaries = sorted(
            {0, len(text), *(match.end() for match in delimiter.finditer(text))}
        )
        starts += boundaries[:-1]
        ends += boundaries[1:]
        offsets.append(len(ends))
    fields = [
        pa.nulls(len(ends), pa.string()),
        pa.array(starts, "int64"),
        pa.array(ends, "int64"),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["name", "start", "end"]), offsets
    )


def _attribute_tokens(
    encoder: _SpanEncoder, texts: list[str], section_lists: pa.ListArray, rule: str
) -> pa.StructArray:
    token_starts, token_ends, token_offsets = encoder.spans(texts)
    sections = section_lists.flatten()
    offsets = sizes_to_offsets(section_lists.value_lengths().to_numpy())
    starts, ends = _section_offsets(
        sections, parent_indices(offsets), np.array([*map(len, texts)])
    )

    # Tokens are sorted by position, so those overlapping a section form a contiguous range.
    first_tokens = np.searchsorted(token_ends, starts, "right")
    n_overlaps = np.where(
        ends > starts, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    token_idx = concat_ranges(first_tokens, n_overlaps)
    section_idx = parent_indices(sizes_to_offsets(n_overlaps))
    n_sections = np.bincount(token_idx, minlength=len(token_starts))

    is_crossing = n_sections[token_idx] > 1
    token_idx = token_idx[is_crossing]
    section_idx = section_idx[is_crossing]
    left = np.maximum(token_starts[token_idx], starts[section_idx])
    right = np.minimum(token_ends[token_idx], ends[section_idx])
    order = np.lexsort(
        ({"most": left - right, "first": left, "last": -right}[rule], token_idx)
    )
    overcounted_sections = section_idx[order][~changes(token_idx[order])]
    n_tokens = pa.array(
        n_overlaps - np.bincount(overcounted_sections, minlength=len(sections))
    )

    names = ["name", "start", "end", "n_tokens"]
    section_counts = pa.StructArray.from_arrays([*sections.flatten(), n_tokens], names)
    counts = {
        "n_tokens": np.diff(token_offsets),
        "n_crossing": list_sums(n_sections > 1, token_offsets),
        "n_outside": list_sums(n_sections == 0, token_offsets),
        "sections": to_list_array(section_counts, offsets),
    }
    return pa.record_batch(counts).to_struct_array()


def _section_offsets(
    sections: pa.StructArray, text_indices: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip each section to its text and return the starts and ends in the concatenated texts."""
    _, starts, ends = sections.flatten()
    text_offsets = sizes_to_offsets(lengths)[text_indices]
    text_lengths = lengths[text_indices]
    spans = (starts.fill_null(lengths.max()).to_numpy(), ends.fill_null(0).to_numpy())
    return tuple(np.clip(bound, 0, text_lengths) + text_offsets for bound in spans)
