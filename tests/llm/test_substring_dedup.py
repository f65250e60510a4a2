import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    doc_sort_key,
    sort_rows,
    random_words,
    collect_results,
)
from trafficsift.llm import blocks
from trafficsift.llm.substring_dedup import find_equal_windows, remove_repeated_passages


def brute_force_dedup(docs, length):
    encoded_docs = [(i, (text or "").encode()) for i, text in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded_docs, key=lambda doc: doc_sort_key(doc[0])):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(
                data[offset : offset + length], doc_sort_key(doc_id)
            )
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data) + 1)
        for offset in range(len(data) - length + 1):
            if first_doc_by_window[data[offset : offset + length]] < doc_sort_key(
                doc_id
            ):
                removal_mask[offset : offset + length] = b"\1" * length
        boundaries = [
            offset
            for offset in range(len(removal_mask))
            if removal_mask[offset] != removal_mask[offset - 1]
        ]
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


@pytest.mark.parametrize(
    ("length", "hot_texts"), [(50, 4096), (50, 3), (7, 20), (100, 5), (1, 9)]
)
def test_removed_spans_match_brute_force(spark, length, hot_texts):
    rng = random.Random(length + hot_texts)
    passages = [random_words(rng, n) for n in (3, 8, 9, 30, 60)] + [
        ["la"] * 70,
        ["星"] * 25,
        ["a" * 130],
    ]

    def make_text():
        parts = (
            apply_random_edits(rng, words, rng.randint(0, 2))
            for words in rng.choices(passages, k=3)
        )
        return " ".join(word for part in parts for word in part)

    docs = [(rng.randrange(150), make_text()) for _ in range(200)]
    long_text = " ".join(random_words(rng, 30_000))
    docs += EDGE_CASE_DOCS + [
        (300, docs[0][1]),
        (301, long_text),
        (302, long_text[70_000:] + "!" + long_text[:60]),
    ]
    docs += [
        (303, "#" * length),
        (304, "#" * length),
        (305, "#" * (length - 1)),
        (306, "\0" * 99),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, docs), length, hot_texts, block_bytes=60_000
    )
    actual = collect_results(deduped_df, "doc_id", "n_bytes", "removed_spans", "kept")
    assert actual == sort_rows(brute_force_dedup(docs, length))


@pytest.mark.parametrize("hot_texts", [5, 4096])
def test_removed_spans_match_brute_force_above_direct_block_limit(
    spark, monkeypatch, hot_texts
):
    rng = random.Random(8)
    common_passage = random_words(rng, 25)
    rare_passages = [random_words(rng, 15) for _ in range(100)]

    def make_text():
        return " ".join(
            apply_random_edits(rng, common_passage, rng.randint(0, 1))
            + rng.choice(rare_passages)
        )

    docs = [
        (rng.choice([None, -9, *range(50)]), make_text()) for _ in range(300)
    ] + EDGE_CASE_DOCS
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", 1)
    deduped_df = remove_repeated_passages(
        documents(spark, docs), 50, hot_texts, block_bytes=3000
    )
    actual = collect_results(deduped_df, "doc_id", "n_bytes", "removed_spans", "kept")
    assert actual == sort_rows(brute_force_dedup(docs, 50))


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_radix_sort_orders_and_groups_duplicate_windows(values, length):
    data = bytes(values)
    windows = [
        data[offset : offset + length] for offset in range(len(data) - length + 1)
    ]
    order, group_starts = find_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), length
    )
    counts = Counter(windows)
    assert [windows[offset] for offset in order] == sorted(
        w for w in windows if counts[w] > 1
    )
    assert [windows[offset] for offset in order[group_starts]] == sorted(
        w for w in counts if counts[w] > 1
    )
