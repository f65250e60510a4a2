import numpy as np
from pytest import approx

from tests.builders import make_ua_keys_df, rows
from tests.compare import run_sql
from trafficsift.operators.sketches import estimate_frequent_agents
from trafficsift.plans import anomalies, anomalies_sql, traffic
from trafficsift.plans.common_sql import (
    HITS,
    IS_REGISTERED,
    KNOWN_BOTS,
    LABELS,
    SHOP_SESSIONS,
    key,
)

KEYED_HITS = f"""{HITS}, {KNOWN_BOTS},
keyed AS (
    SELECT *, nullif({key("user_agent")}, '') AS ua_key, {IS_REGISTERED} AS known FROM hits)"""


def test_approx_reach_is_within_five_percent(spark, tables):
    statement = f"""
        WITH {KEYED_HITS}
        SELECT run_at::DATE AS run_date, count(DISTINCT visitor_id) AS n_visitors,
               count(DISTINCT ua_key) AS n_agent_keys,
               count(DISTINCT ua_key) FILTER (NOT known) AS n_new_keys
        FROM generate_series(TIMESTAMPTZ '2024-01-02', TIMESTAMPTZ '2024-01-31', INTERVAL 1 DAY)
             AS runs (run_at)
        LEFT JOIN keyed ON ts >= run_at - INTERVAL 20 DAY AND ts < run_at GROUP BY 1"""
    exact = run_sql(statement, tables).to_pandas().set_index("run_date").sort_index()
    estimates = traffic.approx_lookback_reach(spark, tables).toPandas()
    estimates = estimates.set_index("run_date").sort_index()
    assert list(estimates.index) == list(exact.index)
    assert ((estimates - exact).abs() <= (0.05 * exact).clip(lower=2)).all(axis=None)


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, tables):
    statement = f"""
        WITH {KEYED_HITS}
        SELECT ua_key, known, count(*) AS n FROM keyed WHERE ua_key IS NOT NULL GROUP BY ALL"""
    exact = run_sql(statement, tables).to_pandas().set_index("ua_key")
    estimates = (
        traffic.approx_heavy_agents(spark, tables)
        .toPandas()
        .set_index("ua_key")
        .join(exact)
    )
    tolerance = exact.n.sum() / 2000
    assert set(exact.index[exact.n >= 2 * tolerance]) <= set(estimates.index)
    assert (estimates.n >= tolerance).all() and (
        (estimates.est_hits - estimates.n).abs() <= tolerance
    ).all()
    assert (estimates.is_registered == estimates.known).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    agent_expr = "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 999 = 1 THEN 'é星' ELSE string(id) END"
    hits_df = spark.range(0, 400_000, numPartitions=6).selectExpr(
        f"{agent_expr} AS user_agent"
    )
    estimates = {
        key: rest
        for key, *rest in rows(
            estimate_frequent_agents(hits_df, make_ua_keys_df(spark, "hot"))
        )
    }
    assert estimates == {
        "hot": [approx(133_334, abs=200), True],
        "é星": [approx(401, abs=200), False],
    }


def test_approx_quantile_rank_error_is_within_tolerance(spark, tables):
    statement = f"WITH {SHOP_SESSIONS}, {KNOWN_BOTS}, {LABELS} FROM sessions NATURAL JOIN labels"
    sessions = run_sql(statement, tables).to_pandas()
    estimates = anomalies.approx_feature_quantiles(spark, tables).collect()
    assert len(estimates) == 2 * 6 * 5
    for label, feature, pct, estimate in estimates:
        values = sessions.loc[sessions.known_bot_by_ua == label, feature]
        assert (values < estimate).sum() <= (pct / 100 + 0.002) * len(values) + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.002) * len(values) - 1


def test_approx_anomaly_scores_and_flags_are_close_to_exact(spark, tables):
    exact = run_sql(anomalies_sql.FLAG_ANOMALIES, tables).to_pandas()
    merged = (
        anomalies.approx_anomalies(spark, tables)
        .toPandas()
        .merge(exact, validate="1:1")
    )
    assert len(merged) == len(exact) and np.isfinite(merged.approx_score).all()
    assert np.isclose(merged.approx_score, merged.ecod_score, rtol=0.05).mean() >= 0.99
    assert (
        merged.is_anomaly != merged.ecod_is_anomaly
    ).sum() <= 2 + merged.ecod_is_anomaly.sum() / 10
