import random
import re

import pytest

from tests.builders import make_df
from tests.compare import LARGE_SCALE_CONF
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    lowercase_ascii,
    sort_rows,
    random_words,
    collect_results,
)
from trafficsift.llm.decontamination import find_contamination
from trafficsift.session import configured

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_without_punctuation(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(text, items, window):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize_without_punctuation(item_text)
        n = min(len(words), window)
        for i in range(len(words) - n + 1 if n else 0):
            item_ids_by_ngram.setdefault(tuple(words[i : i + n]), set()).add(item_id)
    words = tokenize_without_punctuation(text)
    matched_positions = set()
    matched_ids = set()
    for n in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - n + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[i : i + n])):
                matched_positions.update(range(i, i + n))
                matched_ids |= item_ids - {None}
    boundaries = sorted(matched_positions ^ {pos + 1 for pos in matched_positions})
    spans = [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return len(words), len(matched_positions), sorted(matched_ids), spans


@pytest.mark.parametrize(
    ("window", "gram", "lengths"),
    [(10, 5, [10, 11, 30]), (10, 5, [1, 2, 4, 5, 7, 9, 10, 25]), (6, 1, [5, 6, 12])],
)
def test_contamination_matches_brute_force(spark, window, gram, lengths):
    rng = random.Random(len(lengths))
    passages = [random_words(rng, n) for n in lengths * 3] + [
        rng.choices("ab", k=30),
        ["la"] * 12,
    ]
    items = [(i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[2],
        (99, items[2][1]),
        (100, None),
        (101, "?!"),
        (None, "nameless " * 10),
    ]

    def make_document_text():
        words = []
        for passage in rng.choices(passages, k=3):
            words += passage[rng.choice([0, 0, 1, 5]) : rng.choice([99, 99, 9, 14])]
            words += rng.choices("ab", k=rng.choice([0, 1, 25]))
        return "".join(
            w.capitalize() + rng.choice([" ", ", ", "_", "\n"]) for w in words
        )

    docs = (
        [(i, make_document_text()) for i in range(150)]
        + EDGE_CASE_DOCS
        + [(200, "nameless " * 11)]
    )
    docs += [(201, " ".join(random_words(rng, 50_000) + passages[2]))]
    with configured(spark, LARGE_SCALE_CONF):
        result = find_contamination(
            documents(spark, docs), make_df(spark, items, ITEMS_SCHEMA), window, gram
        )
        result = collect_results(
            result, "doc_id", "n_words", "n_hit", "item_ids", "hit_spans"
        )
    assert result == sort_rows(
        (i, *brute_force_contamination(text, items, window)) for i, text in docs
    )
    assert sum(row[2] > 0 for row in result) > 50


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_results(result, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
