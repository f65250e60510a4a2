import pytest

from tests.builders import make_df
from tests.compare import assert_matches_sql
from trafficsift.llm import queries, queries_sql

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        make_df(spark, [], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.fuzzy_line_dedup,
        queries.benchmark_overlap,
        queries.lattice_likelihood,
        queries.nearest_vectors,
        queries.jaccard_groups,
        queries.quality_scores,
        queries.personal_data,
        queries.sentence_token_counts,
        queries.repeated_passages,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
