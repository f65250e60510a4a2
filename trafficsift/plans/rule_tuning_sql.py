"""What the queries in :mod:`trafficsift.plans.rule_tuning` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    ALL_AGENTS,
    ALL_VERDICTS,
    HAS_KEYWORD,
    HITS,
    IS_ALLOWLISTED,
    IS_REGISTERED,
    KNOWN_BOTS,
    csv_records,
    matches,
)

_RELEASE = f"""{csv_records("pattern_csv", "number", "pattern")},
release AS (
    SELECT line_no,
           CASE WHEN NOT coalesce(regexp_full_match(number, '[0-9]{{1,9}}'), false) THEN 'malformed'
                WHEN pattern = '' THEN 'empty'
                WHEN try(regexp_matches('', pattern)) IS NULL THEN 'invalid'
                ELSE 'ok' END AS status,
           CASE WHEN status <> 'malformed' THEN number::INT END AS n,
           CASE WHEN status <> 'malformed' THEN pattern END AS regex_pattern
    FROM records)"""

READ_RULES = f"WITH {_RELEASE} FROM release"

RULE_UPGRADE_IMPACT = f"""
WITH {ALL_VERDICTS}, {_RELEASE},
next_rules AS MATERIALIZED (
    SELECT 'crawlers' AS detector, line_no AS priority, regex_pattern, NULL AS category
    FROM release WHERE status = 'ok'),
{matches("next_rules", "next_matches")},
compared AS (
    SELECT user_agent, votes AS old_votes, n_hits,
           votes - contains(detected_by, 'crawlers')::INT
                 + (user_agent IN (SELECT user_agent FROM next_matches))::INT AS new_votes
    FROM verdicts WHERE NOT allowlisted)
SELECT user_agent, old_votes, new_votes,
       CASE WHEN old_votes = 0 THEN 'gained' WHEN new_votes = 0 THEN 'lost' ELSE 'votes_only' END
           AS effect,
       n_hits
FROM compared WHERE old_votes <> new_votes
"""

RULE_USAGE = f"""
WITH {HITS}, {ALL_AGENTS}, {matches()},
shared AS (SELECT *, count(*) OVER (PARTITION BY user_agent, detector) AS n_rules FROM matches)
SELECT detector, priority, regex_pattern, count(user_agent) AS n_agents,
       coalesce(sum(n_hits), 0)::BIGINT AS n_hits, count(*) FILTER (n_rules = 1) AS n_sole_agents
FROM bot_rules LEFT JOIN shared USING (detector, priority, regex_pattern) GROUP BY ALL
"""

_GREEDY_ROUND_TEMPLATE = """
pick_{n} AS MATERIALIZED (
    SELECT {n} AS round_no, detector, priority, regex_pattern, count(*) AS n_agents,
           sum(n_hits)::BIGINT AS n_hits
    FROM left_{before} GROUP BY detector, priority, regex_pattern
    ORDER BY 6 DESC, detector, priority LIMIT 1),
left_{n} AS MATERIALIZED (
    FROM left_{before} WHERE user_agent NOT IN (
        SELECT user_agent FROM left_{before} SEMI JOIN pick_{n} USING (detector, priority)))"""

FALLBACK_RULE_COVER = f"""
WITH {HITS}, {ALL_AGENTS}, {matches()},
left_0 AS MATERIALIZED (FROM matches WHERE NOT {IS_ALLOWLISTED} AND NOT {HAS_KEYWORD}),
{",".join(_GREEDY_ROUND_TEMPLATE.format(n=n, before=n - 1) for n in range(1, 11))}
{" UNION ALL ".join(f"FROM pick_{n}" for n in range(1, 11))}
"""

ALLOWLIST_OVERRIDES = f"""
WITH {ALL_VERDICTS}, {KNOWN_BOTS}
SELECT user_agent, n_voters AS overruled_votes, voters AS overruled_by, n_hits,
       {IS_REGISTERED} AS is_registered
FROM ballots WHERE allowlisted
"""

VOTE_THRESHOLD_SWEEP = f"""
WITH {ALL_VERDICTS}, {KNOWN_BOTS},
judged AS (
    SELECT min_votes, user_agent, n_hits, {IS_REGISTERED} AS is_registered,
           NOT allowlisted AND votes >= min_votes AS flagged
    FROM range(5) AS thresholds (min_votes) LEFT JOIN verdicts ON true)
SELECT min_votes::INT AS min_votes, count(user_agent) AS n_agents,
       count(*) FILTER (flagged) AS n_bot_agents,
       count(*) FILTER (flagged AND is_registered) AS n_registered_bots,
       coalesce(sum(n_hits) FILTER (flagged), 0)::BIGINT AS n_bot_hits
FROM judged GROUP BY 1
"""

DETECTOR_ABLATION = f"""
WITH {ALL_VERDICTS}
SELECT detector, count(user_agent) AS n_agents, coalesce(sum(n_hits), 0)::BIGINT AS n_hits,
       count(*) FILTER (votes = 1) AS n_sole_agents,
       coalesce(sum(n_hits) FILTER (votes = 1), 0)::BIGINT AS n_sole_hits
FROM (VALUES ('catalog'), ('community'), ('crawlers'), ('regex')) AS detectors (detector)
LEFT JOIN verdicts ON contains(detected_by, detector)
GROUP BY detector
"""
