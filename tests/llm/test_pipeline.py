import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_df, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_words,
    collect_results,
)
from trafficsift.sources.scratch import materialize

RNG = random.Random(12)
CLEAN_DOCS = [(i, " ".join(random_words(RNG, 80))) for i in range(60)]
LOW_QUALITY_DOCS = [
    (i, "!! ".join(random_words(RNG, 80)).upper()) for i in range(60, 80)
]
FOOTER, ITEM, OWN = (" ".join(random_words(RNG, n)) for n in (12, 15, 60))
INJECTED_DOCS = [
    (100, f"{' '.join(random_words(RNG, 60))}\n{FOOTER}"),
    (101, f"{OWN}\n{FOOTER}."),
    (102, CLEAN_DOCS[0][1]),
    (
        103,
        CLEAN_DOCS[1][1][:250] + CLEAN_DOCS[1][1][250:].replace(" ", "\n", 1) + " more",
    ),
    (104, f"{' '.join(random_words(RNG, 60))} {ITEM}"),
]


def with_all_columns(docs_df):
    conflicting_columns = dict.fromkeys(
        ["n_hit", "is_first", "n_lines_removed", "copy_no"], F.lit("mine")
    )
    source = (F.col("doc_id") % 2).cast("string")
    return docs_df.withColumns(
        {"source": source, "n_chars": F.length("text").cast("long")}
        | conflicting_columns
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_all_columns(
            documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS)
        ),
        "labels": make_df(
            spark, [(i, int(i < 60)) for i in range(80)], "doc_id long, quality int"
        ),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def run_stage(spark, docs_df, sf_dir):
            stage_inputs.append(
                {
                    row[0]: row[1:]
                    for row in collect_results(docs_df, "doc_id", "text", "n_chars")
                }
            )
            return stage(spark, docs_df, sf_dir)

        return run_stage

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mix_df = corpus_pipeline.run(spark, folder)

    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids == [set(range(60, 80)), {102}, {103}, {104}]
    assert stage_inputs[-1][101] == (OWN, len(OWN))
    assert all(
        stage_inputs[-1][doc_id][0] == text
        for doc_id, text in [*CLEAN_DOCS, INJECTED_DOCS[0]]
    )
    assert all(
        stage_inputs[-1][doc_id][0] == text
        for doc_id, text in rows(mix_df, "doc_id", "text")
    )
    tokens_by_source = dict(rows(mix_df.groupBy("source").sum("size")))
    assert tokens_by_source["1"] / tokens_by_source["0"] == pytest.approx(2, rel=0.05)


def test_stages_handle_edge_case_docs_and_preserve_schema(spark, folder):
    docs_df = materialize(with_all_columns(documents(spark, EDGE_CASE_DOCS)))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert name == "source_mixing" or result_df.dtypes == docs_df.dtypes
        stage_outputs[name] = collect_results(result_df, "doc_id", "text")
        assert set(stage_outputs[name]) <= set(EDGE_CASE_DOCS)
    duplicate_doc = EDGE_CASE_DOCS[8]
    assert stage_outputs["line_dedup"] == sort_rows(
        doc for doc in EDGE_CASE_DOCS if doc != duplicate_doc
    )
    assert stage_outputs["jaccard_near_duplicates"] == sort_rows(
        set(EDGE_CASE_DOCS) - {duplicate_doc}
    )
    assert stage_outputs["benchmark_decontamination"] == sort_rows(EDGE_CASE_DOCS)


def test_stages_return_no_rows_for_empty_input(spark, folder):
    empty_df = with_all_columns(documents(spark, []))
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
