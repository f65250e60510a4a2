import random
from itertools import accumulate, pairwise

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_DOCS, documents, random_words, collect_results
from trafficsift.llm.token_counts import (
    ATTRIBUTION_RULES,
    SPLIT_PATTERN,
    count_tokens,
    concat_fields,
)
from trafficsift.llm.vocabularies import read_bpe_ranks, vocabulary_path


@pytest.fixture(scope="module")
def ranks():
    return read_bpe_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def brute_force_token_counts(encoding, text, sections, rule):
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    token_lengths = map(
        len, encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    )
    section_offsets = [
        set() if None in span else set(range(*span)) for _, *span in sections
    ]
    counts = [0] * len(sections)
    sections_per_token = []
    for start, end in pairwise([0, *accumulate(token_lengths)]):
        overlaps = [
            (offsets & set(byte_to_char[start:end]), i)
            for i, offsets in enumerate(section_offsets)
        ]
        candidates = [
            ({"most": -len(s), "first": min(s), "last": -max(s)}, i)
            for s, i in overlaps
            if s
        ]
        sections_per_token.append(len(candidates))
        if candidates:
            counts[min((sort_keys[rule], i) for sort_keys, i in candidates)[1]] += 1
    return (
        len(sections_per_token),
        sum(n > 1 for n in sections_per_token),
        sections_per_token.count(0),
        counts,
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_are_attributed_to_sections_by_rule(spark, ranks, encoding, rule):
    rng = random.Random(2)

    def make_document():
        text = " ".join(
            rng.sample([*random_words(rng, 6), "😀星", "\n\n", "<|endoftext|>"], 6)
        )
        boundaries = [
            rng.choice([None, -2, 999, *range(len(text))])
            for _ in range(rng.randint(0, 8))
        ]
        return text, [("part", *span) for span in pairwise(boundaries)]

    docs = [make_document() for _ in range(300)] + [
        (None, [("a", 0, 5)]),
        ("abc", None),
        ("", []),
    ]
    docs_df = make_df(
        spark, docs, "text string, parts array<struct<n: string, a: int, z: int>>"
    )
    counts_df = count_tokens(docs_df, ranks, F.col("parts"), rule)
    actual = counts_df.select(
        "n_tokens", "n_crossing", "n_outside", "sections.n_tokens"
    ).collect()
    assert actual == [
        brute_force_token_counts(encoding, text or "", sections or [], rule)
        for text, sections in docs
    ]


def test_sentence_spans_cover_edge_case_and_very_long_texts(spark, ranks, encoding):
    docs = [
        *EDGE_CASE_DOCS,
        (1, "One. Two?\n\n3.5 more"),
        (2, "Again and again. " * 40_000),
    ]
    counts_df = count_tokens(
        documents(spark, docs).withColumn("n_tokens", F.lit("old")), ranks
    )
    actual = collect_results(counts_df, "text", "n_tokens", "sections")
    assert len(actual) == len(docs)
    for text, n_tokens, sections in actual:
        assert n_tokens == len(encoding.encode_ordinary(text or ""))
        assert n_tokens == sum(section["n_tokens"] for section in sections)
        sentences = [text[section["start"] : section["end"]] for section in sections]
        assert "".join(sentences) == (text or "")
        assert text != docs[-2][1] or sentences == ["One. ", "Two?\n\n", "3.5 more"]


def test_long_texts_without_split_points_are_fully_counted(spark, ranks):
    docs = [(1, "a" * 2_000_000), (2, " " * 2_000_000 + "a")]
    counts_df = count_tokens(documents(spark, docs), ranks)
    assert collect_results(counts_df, "doc_id", "n_tokens") == [
        (1, 500_000),
        (2, 2_000_000),
    ]


def test_field_tokens_are_counted_in_concatenated_text(spark, ranks):
    df = make_df(
        spark, [("Hello", None, "big world")], "title string, lead string, body string"
    )
    text, sections = concat_fields(df.columns)
    [row] = count_tokens(df.withColumn("text", text), ranks, sections).collect()
    assert [(s.name, s.n_tokens) for s in row.sections] == [
        ("title", 1),
        ("lead", 0),
        ("body", 2),
    ]
    assert (row.n_tokens, row.n_outside) == (5, 2)
