"""What the queries in :mod:`trafficsift.plans.discovery` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    ALL_VERDICTS,
    HITS,
    IS_REGISTERED,
    KNOWN_BOTS,
    key,
    new_agents,
    verdicts,
)

_NEW_VERDICTS = f"{HITS}, {KNOWN_BOTS}, {new_agents()}, {verdicts()}"
_DELTA = "SELECT user_agent, 1 AS bot_flag, category FROM verdicts WHERE is_bot"

NEW_USER_AGENTS = f"WITH {HITS}, {KNOWN_BOTS}, {new_agents()} FROM agents"

DISCOVER_BOTS = f"WITH {_NEW_VERDICTS} {_DELTA}"

DISCOVERY_AUDIT = f"""
WITH {_NEW_VERDICTS} SELECT user_agent, is_bot, votes, detected_by, category FROM verdicts
"""

DISCOVER_WITH_FALLBACK = f"""
WITH {HITS}, {KNOWN_BOTS},
{new_agents("dataset <> 'outlet' AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'")},
{verdicts(min_votes=2)}
{_DELTA}
"""

SCHEDULED_DISCOVERY = f"""
WITH {ALL_VERDICTS}, {KNOWN_BOTS},
judged AS (
    SELECT {key("user_agent")} AS ua_key, run_at::DATE AS run_date, min(user_agent) AS user_agent
    FROM hits
    JOIN generate_series(TIMESTAMPTZ '2024-01-25', TIMESTAMPTZ '2024-01-31', INTERVAL 1 DAY)
         AS runs (run_at) ON ts >= run_at - INTERVAL 20 DAY AND received_at < run_at
    WHERE {key("user_agent")} <> '' AND NOT {IS_REGISTERED}
    GROUP BY 1, 2)
SELECT ua_key, run_date, user_agent, category
FROM judged JOIN verdicts USING (user_agent) WHERE is_bot
QUALIFY run_date = min(run_date) OVER (PARTITION BY ua_key)
"""

DISCOVER_AND_EXCLUDE = f"""
WITH {_NEW_VERDICTS},
marked AS (
    SELECT dataset, received_at::DATE AS received_day, {IS_REGISTERED} AS is_known,
           coalesce({key("user_agent")} IN (SELECT ua_key FROM verdicts WHERE is_bot), false)
               AS is_new
    FROM hits)
SELECT dataset, received_day, count(*) AS n_hits, count(*) FILTER (is_known) AS n_known_hits,
       count(*) FILTER (is_new) AS n_new_hits,
       count(*) FILTER (NOT is_known AND NOT is_new) AS n_clean_hits
FROM marked GROUP BY ALL
"""

DISCOVERY_SUMMARY = f"""
WITH {_NEW_VERDICTS}
SELECT count(*) AS n_new_agents, count(*) FILTER (is_bot) AS n_bots,
       count(*) FILTER (allowlisted) AS n_allowlisted,
       count(*) FILTER (votes BETWEEN 1 AND 3) AS n_disputed,
       100 * n_bots / greatest(n_new_agents, 1) AS bot_percent,
       CASE WHEN n_bots = 0 THEN 'empty' WHEN n_bots > 50000 THEN 'above_limit' ELSE 'ok' END
           AS status
FROM verdicts
"""

CATEGORY_COUNTS = f"""
WITH {_NEW_VERDICTS}
SELECT category, count(*) AS n_user_agents,
       row_number() OVER (ORDER BY count(*) DESC, category)::INT AS row_rank
FROM verdicts WHERE category <> '' GROUP BY category
"""

VOTER_COMBINATIONS = f"""
WITH {_NEW_VERDICTS}
SELECT detected_by, count(*) AS n_user_agents,
       row_number() OVER (ORDER BY count(*) DESC, detected_by)::INT AS row_rank
FROM verdicts WHERE is_bot GROUP BY detected_by QUALIFY row_rank <= 20
"""

DISPUTED_AGENTS = f"""
WITH {_NEW_VERDICTS}
SELECT user_agent, row_number() OVER (ORDER BY votes, user_agent)::INT AS row_rank,
       is_bot, votes, detected_by, category, count(*) OVER () AS n_disputed
FROM verdicts WHERE votes BETWEEN 1 AND 3 QUALIFY row_rank <= 30
"""

UNFLAGGED_FAMILIES = f"""
WITH {_NEW_VERDICTS}
SELECT regexp_replace(ua_key, '[a-z0-9]*[0-9][a-z0-9]*', '#', 'g') AS family,
       count(*) AS n_user_agents, min(user_agent) AS example_agent
FROM verdicts WHERE votes = 0 AND NOT allowlisted GROUP BY 1
"""
