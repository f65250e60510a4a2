"""What the exact queries in :mod:`trafficsift.plans.anomalies` return, as DuckDB SQL."""

from trafficsift.operators.features import FEATURES
from trafficsift.plans.common_sql import (
    KNOWN_BOTS,
    LABELS,
    REVIEW_VERDICTS,
    SHOP_SESSIONS,
)

_FEATURE_VALUES = f"""{SHOP_SESSIONS},
cells AS MATERIALIZED (
    SELECT session_id, session_start, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS x
    FROM sessions)"""

_SUMS = """
    SELECT session_id, sum(low ORDER BY feature) AS left_sum,
           sum(high ORDER BY feature) AS right_sum,
           sum(CASE WHEN skew < 0 THEN low ELSE high END ORDER BY feature) AS auto_sum,
           round(greatest(left_sum, right_sum, auto_sum), 6) AS ecod_score,
           sum(greatest(low, high) ORDER BY feature) AS per_feature_score
    FROM {} GROUP BY session_id"""


def _build_score_ctes(source: str = "cells") -> str:
    """Build the ``terms`` (per session and feature), ``scores`` (per session) and ``flags`` CTEs."""
    return f"""
terms AS (
    SELECT *, -ln(cume_dist() OVER (PARTITION BY feature ORDER BY x)) AS low,
           -ln(cume_dist() OVER (PARTITION BY feature ORDER BY x DESC)) AS high,
           skewness(x) OVER (PARTITION BY feature) AS skew
    FROM {source}),
scores AS MATERIALIZED ({_SUMS.format("terms")}),
flags AS (
    SELECT session_id, ecod_score, quantile_cont(ecod_score, 0.98) OVER () AS threshold,
           (ecod_score > round(threshold, 10))::INT AS ecod_is_anomaly
    FROM scores)"""


_SCORES = f"{_FEATURE_VALUES}, {_build_score_ctes()}"

_RANKED = f"""{_SCORES}, {KNOWN_BOTS}, {LABELS},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY ecod_score DESC, session_id)::INT AS row_rank
    FROM scores JOIN labels USING (session_id) JOIN sessions USING (session_id))"""

ROBUST_SCALE = f"""
WITH {_FEATURE_VALUES},
quartiles AS (SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM cells GROUP BY feature),
scaled AS (
    SELECT session_id, feature, (x - q[2]) / CASE WHEN q[3] = q[1] THEN 1 ELSE q[3] - q[1] END AS x
    FROM cells JOIN quartiles USING (feature))
SELECT session_id, {", ".join(f"max(x) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM scaled GROUP BY session_id
"""

ECOD_SCORES = f"WITH {_SCORES} FROM scores"

FLAG_ANOMALIES = f"WITH {_SCORES} FROM flags"

EXPLAIN_ANOMALIES = f"""
WITH {_SCORES}
SELECT session_id, feature, x AS feature_value, greatest(low, high) AS contribution,
       CASE WHEN low > high THEN 'low' ELSE 'high' END AS direction
FROM terms JOIN flags USING (session_id) WHERE ecod_is_anomaly = 1
"""

TOP_ANOMALIES = f"""
WITH {_RANKED}
SELECT session_id, row_rank, n_hits, duration_seconds, unique_pages, interaction_ratio,
       known_bot_by_ua, ecod_score, useragent
FROM ranked WHERE row_rank <= 15
"""

ANOMALY_OVERLAP = f"""
WITH {_RANKED}
SELECT session_id, row_rank, ecod_score, known_bot_by_ua,
       known_bot_by_ua = 0
           AND row_number() OVER (PARTITION BY known_bot_by_ua ORDER BY row_rank) <= 15
           AS to_inspect,
       sum(known_bot_by_ua) OVER ()::BIGINT AS n_known,
       sum(1 - known_bot_by_ua) OVER ()::BIGINT AS n_unlabeled
FROM ranked WHERE row_rank <= 100
"""

FLAG_RATE = f"""
WITH {_SCORES}, {KNOWN_BOTS}, {LABELS}
SELECT flag, sum(is_set)::BIGINT AS n_flagged, count(*) AS n_rows, 100 * avg(is_set) AS "percent"
FROM (SELECT unnest(['known_bot_by_ua', 'ecod_is_anomaly', 'both']) AS flag,
             unnest([known_bot_by_ua, ecod_is_anomaly, least(known_bot_by_ua, ecod_is_anomaly)])
                 AS is_set
      FROM flags JOIN labels USING (session_id))
GROUP BY flag
"""

SUSPECT_AGENTS = f"""
WITH {_SCORES}, {KNOWN_BOTS}, {LABELS}
SELECT ua_key, count(DISTINCT visitor_id) AS n_visitors, count(*) AS n_sessions,
       sum(ecod_is_anomaly)::BIGINT AS n_anomalous, max(ecod_score) AS max_score,
       100 * avg(ecod_is_anomaly) AS anomalous_percent
FROM flags JOIN labels USING (session_id) JOIN sessions USING (session_id)
WHERE known_bot_by_ua = 0 AND ua_key <> '' GROUP BY ua_key HAVING n_anomalous > 0
"""

CONTAMINATION_SWEEP = f"""
WITH {_RANKED}, {REVIEW_VERDICTS},
limits AS (
    SELECT unnest([5, 10, 20, 50, 100]) AS contamination_permille,
           unnest(quantile_cont(ecod_score, [0.995, 0.99, 0.98, 0.95, 0.9])) AS threshold
    FROM scores)
SELECT contamination_permille, threshold, count(session_id) AS n_flagged,
       count(*) FILTER (known_bot_by_ua = 1) AS n_known_flagged,
       count(*) FILTER (known_bot_by_ua = 0) AS n_candidates,
       count(*) FILTER (known_bot_by_ua = 0 AND hand_verdict = 'bot') AS n_confirmed,
       count(*) FILTER (known_bot_by_ua = 0 AND hand_verdict = 'human') AS n_refuted
FROM limits LEFT JOIN ranked ON ecod_score > round(threshold, 10)
LEFT JOIN reviewed USING (visitor_id) GROUP BY ALL
"""

SCORE_AGAINST_BASELINE = f"""
WITH {_FEATURE_VALUES},
dated AS (SELECT *, session_start < TIMESTAMPTZ '2024-01-28 00:00:00+00' AS is_earlier FROM cells),
{_build_score_ctes("dated WHERE is_earlier")},
recent_terms AS (
    SELECT session_id, feature, 1 + sum(is_earlier::INT) OVER same AS n,
           -ln((1 + sum(is_earlier::INT) OVER (same ORDER BY x)) / n) AS low,
           -ln((1 + sum(is_earlier::INT) OVER (same ORDER BY x DESC)) / n) AS high,
           skewness(x) FILTER (is_earlier) OVER same AS skew
    FROM dated WINDOW same AS (PARTITION BY feature) QUALIFY NOT is_earlier)
SELECT session_id, ecod_score,
       coalesce(ecod_score > (SELECT round(max(threshold), 10) FROM flags), false)::INT
           AS ecod_is_anomaly
FROM ({_SUMS.format("recent_terms")})
"""

PR_AUC = f"""
WITH {_SCORES}, {KNOWN_BOTS}, {LABELS},
rankings AS (
    FROM unnest({["ecod_score", *FEATURES]}) AS names (feature),
         (VALUES ('high', -1), ('low', 1)) AS directions (direction, sign)),
points AS (
    SELECT DISTINCT feature, direction, sign * x AS place,
           sum(known_bot_by_ua) OVER so_far / nullif(sum(known_bot_by_ua) OVER same, 0) AS recall,
           sum(known_bot_by_ua) OVER so_far / count(*) OVER so_far AS share_right
    FROM (SELECT session_id, feature, x FROM cells
          UNION ALL SELECT session_id, 'ecod_score', ecod_score FROM scores)
    JOIN labels USING (session_id) JOIN rankings USING (feature)
    WINDOW same AS (PARTITION BY feature, direction), so_far AS (same ORDER BY sign * x)),
trapezoids AS (
    SELECT feature, direction,
           (recall - lag(recall, 1, 0) OVER curve)
               * (share_right + lag(share_right, 1, share_right) OVER curve) / 2 AS area
    FROM points WINDOW curve AS (PARTITION BY feature, direction ORDER BY place))
SELECT feature AS score_name, direction, sum(area) AS pr_auc
FROM rankings LEFT JOIN trapezoids USING (feature, direction) GROUP BY ALL
"""
