import pytest

from tests.builders import rows
from tests.compare import QUERIES, SQL_STATEMENTS, assert_matches_sql, run_sql
from trafficsift.plans.common_sql import ALL_VERDICTS, IS_REGISTERED, KNOWN_BOTS, key


def sql_rows(statement, tables):
    return {tuple(row.values()) for row in run_sql(statement, tables).to_pylist()}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), SQL_STATEMENTS[name], tables)


def test_stream_discovery_registers_one_bot_agent_per_new_key(spark, tables):
    statement = f"""
        WITH {ALL_VERDICTS}, {KNOWN_BOTS}
        SELECT {key("user_agent")}, user_agent, 1, category
        FROM verdicts WHERE is_bot AND NOT {IS_REGISTERED}"""
    candidates = sql_rows(statement, tables)
    added = rows(QUERIES["stream_discover"](spark, tables))
    assert set(added) <= candidates
    assert [row[0] for row in added] == sorted({row[0] for row in candidates})


def test_sample_is_drawn_from_all_unflagged_new_agents(spark, tables):
    statement = f"""
        SELECT user_agent, votes, detected_by, count(*) OVER ()
        FROM ({SQL_STATEMENTS["discovery_audit"]}) WHERE NOT is_bot"""
    sample = set(rows(QUERIES["sample_unflagged"](spark, tables)))
    assert len(sample) == 30 and sample <= sql_rows(statement, tables)


def test_keyword_vote_is_independent_of_installed_parsers(spark, tables):
    keyword_vote = "contains(detected_by, 'regex') AS voted"
    classified_df = QUERIES["classify_with_external_parsers"](spark, tables)
    statement = (
        f"SELECT user_agent, {keyword_vote} FROM ({SQL_STATEMENTS['classify_agents']})"
    )
    assert_matches_sql(
        classified_df.selectExpr("user_agent", keyword_vote), statement, tables
    )
