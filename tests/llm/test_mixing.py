import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    collect_results,
    tokenize,
)
from trafficsift.llm.mixing import (
    COST_STEPS,
    capped_targets,
    mix_sources,
    allocate_tokens,
)
from trafficsift.llm.queries import source_mix


def test_excess_is_redistributed_until_all_targets_are_within_limits():
    weights = {"a": 1, "b": 2, "c": 3, "d": 0}
    limits = {"a": 900, "b": 330, "c": 30, "d": 99}
    assert capped_targets(weights, limits, 600) == {"a": 240, "b": 330, "c": 30, "d": 0}
    assert capped_targets(weights, limits, 5000) == limits | {"d": 0}


@pytest.mark.parametrize("seed", range(20))
def test_token_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = [("a",), ("a", "b"), ("b", "c"), ("a", "c")]
    supply = {pattern: rng.randint(0, 3) for pattern in rng.sample(patterns, 3)}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    edges = [(pattern, source) for pattern in supply for source in pattern]

    def score_allocation(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(inflow[s] > quotas[s] for s in inflow) or any(
            outflow[p] > 2 * supply[p] for p in outflow
        ):
            return -1, 0
        negated_costs = (
            -n * COST_STEPS // supply[p]
            for p in outflow
            for n in range(1, outflow[p] + 1)
        )
        return sum(amounts), sum(negated_costs)

    flow = allocate_tokens(supply, quotas, max_repeats=2)
    best_score = max(
        map(
            score_allocation,
            product(*(range(quotas[source] + 1) for _, source in edges)),
        )
    )
    assert (
        score_allocation([flow[pattern][source] for pattern, source in edges])
        == best_score
    )


def test_shared_documents_are_allocated_to_minimize_repetition(spark):
    patterns = (
        [["web"]] * 600
        + [["web", "books", "web"]] * 200
        + [["books"]] * 200
        + [[], None]
    )
    docs = [(i, "word " * 10, sources) for i, sources in enumerate(patterns)]
    docs_df = make_df(spark, docs, "doc_id long, text string, tags array<string>")

    def build_mixture(df, seed=0):
        return mix_sources(
            df, {"web": 2, "books": 3}, F.col("tags"), share=1 / 1.002, seed=seed
        )

    mixture = build_mixture(docs_df)
    sampled_rows = rows(mixture.rows(), "doc_id", "copy_no", "counts_for")
    assert rows(mixture.quotas, "source", "source_size", "routed") == [
        ("books", 4000, 6000),
        ("web", 8000, 4000),
    ]
    allocation_counts = Counter(
        (len(patterns[i]), source) for i, _, source in sampled_rows
    )
    assert allocation_counts == {(1, "web"): 400, (3, "books"): 300, (1, "books"): 300}
    assert max(copy_no for _, copy_no, _ in sampled_rows) == 1
    assert (
        rows(
            build_mixture(docs_df.repartition(5)).rows(),
            "doc_id",
            "copy_no",
            "counts_for",
        )
        == sampled_rows
    )
    assert (
        rows(build_mixture(docs_df, seed=1).rows(), "doc_id", "copy_no", "counts_for")
        != sampled_rows
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, tmp_path):
    rng = random.Random(4)
    sources = ["hot"] * 30_000 + ["Z"] * 20_000 + ["é"] * 4 + [None] * 9000
    docs = [(i, "w " * rng.randint(0, 20), s) for i, s in enumerate(sources)] + [
        (-1, None, "i")
    ]
    docs_df = make_df(spark, docs, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    mix_df = source_mix(spark, str(tmp_path))
    assert mix_df.where("taken NOT IN (0, size, 2 * size, 3 * size)").count() == 0

    token_counts = Counter()
    for _, text, source in docs:
        token_counts[source] += len(tokenize(text))
    unit_share = (token_counts.total() - 3 * token_counts["é"]) / 5
    targets = {
        "Z": unit_share,
        "hot": 2 * unit_share,
        "i": 0,
        "é": 3 * token_counts["é"],
        None: 2 * unit_share,
    }
    totals = (
        mix_df.groupBy("source", "source_size", "target").sum("size", "taken").collect()
    )
    assert len(totals) == 5
    for source, source_size, target, size, sampled_size in totals:
        assert source_size == size == token_counts[source] and target == pytest.approx(
            targets[source]
        )
        assert abs(sampled_size - target) <= 10.5


def test_edge_case_docs_are_sampled_unless_they_have_no_tokens(spark):
    mixture = mix_sources(
        documents(spark, EDGE_CASE_DOCS), {None: 1}, F.array(F.lit(None)), share=2
    )
    token_counts = [(i, len(tokenize(text))) for i, text in EDGE_CASE_DOCS]
    expected = sort_rows(
        (i, size, [None, None] if size else []) for i, size in token_counts
    )
    assert collect_results(mixture.documents, "doc_id", "size", "copies") == expected


def test_rejects_too_many_patterns(spark):
    with pytest.raises(ValueError, match="coarser"):
        mix_sources(
            documents(spark, EDGE_CASE_DOCS), {}, F.array("doc_id"), max_patterns=3
        )
