"""What the queries in :mod:`trafficsift.plans.classification` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    ALL_AGENTS,
    ALL_VERDICTS,
    HAS_KEYWORD,
    HITS,
    LOAD_NUMBER,
    CLASSIFIED_HITS,
    csv_records,
    matches,
    verdicts,
)

CLASSIFY_AGENTS = f"""
WITH {ALL_VERDICTS} SELECT user_agent, is_bot, votes, detected_by, category FROM verdicts
"""

MATCH_KEYWORDS = f"""
WITH {HITS}, {ALL_AGENTS} SELECT user_agent, {HAS_KEYWORD} AS matched FROM agents
"""

MATCH_RULE_PACK = f"""
WITH {HITS}, {ALL_AGENTS}, {matches()}
SELECT user_agent, detector, count(*) OVER pack AS n_rules, priority AS first_priority,
       regex_pattern AS first_pattern, category AS first_category
FROM matches WINDOW pack AS (PARTITION BY user_agent, detector)
QUALIFY priority = min(priority) OVER pack
"""

CLASSIFY_HITS = f"""
WITH {ALL_VERDICTS}, {CLASSIFIED_HITS}
SELECT dataset, hit_id, is_bot, votes, detected_by, category FROM tagged
"""

CLASSIFY_CSV = f"""
WITH {csv_records("agent_csv", "request_id", "user_agent", "source")},
agents AS (SELECT DISTINCT user_agent FROM records WHERE user_agent <> ''), {verdicts()}
SELECT user_agent, is_bot, votes, detected_by, category
FROM records JOIN verdicts USING (user_agent)
"""

INCREMENTAL_VERDICTS = f"""
WITH {ALL_VERDICTS}, {CLASSIFIED_HITS}
SELECT user_agent, is_bot, votes, detected_by, category, min({LOAD_NUMBER}) AS first_load,
       count(*) AS n_hits, max(received_at) AS last_received_at
FROM tagged WHERE user_agent IS NOT NULL GROUP BY ALL
"""

_CONTACT_VOTE = (
    r"CASE WHEN regexp_matches(user_agent, '(?s)\(.*(@|\+http)') THEN 'contact' END"
)

CUSTOM_DETECTOR = f"""
WITH {HITS}, {ALL_AGENTS}, {verdicts(min_votes=2, last_voter=_CONTACT_VOTE)}
SELECT user_agent, is_bot, votes, detected_by, category FROM verdicts
"""

CUSTOM_CATEGORIZER = f"""
WITH {ALL_VERDICTS}
SELECT user_agent, is_bot,
       CASE WHEN is_bot AND contains(user_agent, '/') AND NOT starts_with(user_agent, 'Velzora/')
            THEN lower(split_part(user_agent, '/', 1)) ELSE '' END AS category
FROM verdicts
"""
