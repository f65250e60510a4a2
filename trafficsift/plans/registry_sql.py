"""What the queries in :mod:`trafficsift.plans.registry` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    HITS,
    IS_REGISTERED,
    KNOWN_BOTS,
    LOAD_NUMBER,
    csv_records,
    key,
    verdicts,
)

REGISTRY_KEYS = f"""
WITH {KNOWN_BOTS}
SELECT ua_key, min(user_agent) AS user_agent, count(DISTINCT entry_id) AS n_entries,
       min(registered_at) AS first_registered_at
FROM entries WHERE ua_key <> '' GROUP BY ua_key
"""

_VALIDATED_DELTAS = f"""{csv_records("delta_csv", "user_agent", "flag", "category")},
headed AS (SELECT file_name FROM lines WHERE line_no = 1 AND body = 'User_agent,BOT_FLAG,category'),
checked AS (
    SELECT *, CASE WHEN file_name NOT IN (FROM headed) THEN 'header_drift'
                   WHEN NOT well_formed THEN 'malformed'
                   WHEN flag <> '1' THEN 'bad_flag'
                   WHEN {key("user_agent")} = '' THEN 'blank_agent' END AS reason
    FROM records WHERE NOT ends_with(file_name, '.tmp'))"""

APPEND_REGISTRY = f"""
WITH {KNOWN_BOTS}, {_VALIDATED_DELTAS}
SELECT {key("user_agent")} AS ua_key, user_agent, category, uploaded_at AS registered_at
FROM checked WHERE reason IS NULL AND NOT {IS_REGISTERED}
QUALIFY row_number() OVER (PARTITION BY {key("user_agent")} ORDER BY uploaded_at, line_id) = 1
"""

DELTA_QUARANTINE = f"""
WITH {_VALIDATED_DELTAS}
SELECT file_name, line_no, line_text, reason FROM checked WHERE reason IS NOT NULL
"""

REGISTRY_RECHECK = f"""
WITH {HITS}, {KNOWN_BOTS},
agents AS (SELECT ua_key, min(user_agent) AS user_agent FROM entries WHERE ua_key <> '' GROUP BY 1),
{verdicts()}
SELECT ua_key, verdicts.user_agent, votes,
       CASE WHEN allowlisted THEN 'allowlisted' WHEN is_bot THEN 'confirmed' ELSE 'unconfirmed' END
           AS status,
       count(hit_id) AS n_hits, max(received_at) AS last_received_at
FROM verdicts LEFT JOIN hits ON {key("hits.user_agent")} = ua_key GROUP BY ALL
"""

REGISTRY_CATEGORY_UPSERT = f"""
WITH {KNOWN_BOTS},
agents AS (SELECT DISTINCT user_agent FROM entries WHERE user_agent IS NOT NULL), {verdicts()},
compared AS (
    SELECT *, coalesce(stored_category, '') = '' AND coalesce(category, '') <> '' AS was_filled
    FROM entries LEFT JOIN verdicts USING (user_agent))
SELECT DISTINCT entry_id, user_agent,
       CASE WHEN was_filled THEN category ELSE stored_category END AS category, was_filled
FROM compared
"""

REGISTRATION_LAG = f"""
WITH {HITS}, {KNOWN_BOTS},
dated AS (
    SELECT ua_key, min(registered_at) AS registered_at FROM entries WHERE ua_key <> ''
    GROUP BY ua_key HAVING count(entries.registered_at) = count(*))
SELECT ua_key, registered_at, count(*) AS n_leaked_hits, min(received_at) AS first_received_at,
       (epoch_us(registered_at) - epoch_us(min(received_at))) / 1e6 AS lag_seconds
FROM dated JOIN hits ON {key("user_agent")} = ua_key AND received_at < registered_at
GROUP BY ua_key, registered_at
"""

RESTATE_CLEAN_TRAFFIC = f"""
WITH {HITS}, {KNOWN_BOTS},
agents AS (SELECT ua_key, min(user_agent) AS user_agent FROM entries WHERE ua_key <> '' GROUP BY 1),
{verdicts()},
barred AS (
    SELECT ua_key, list(load_no) AS loads
    FROM (SELECT ua_key, load_no FROM entries, (VALUES (1), (2), (3)) AS loads (load_no)
          WHERE ua_key <> '' AND coalesce(registered_at < DATE '2024-01-27' + load_no, true)
          UNION SELECT ua_key, 4 FROM verdicts WHERE is_bot)
    GROUP BY ua_key),
states AS (
    SELECT load_no, dataset, received_at::DATE AS received_day, {LOAD_NUMBER} < load_no AS is_old,
           NOT coalesce(list_contains(loads, load_no), false) AS is_kept,
           NOT coalesce(list_contains(loads, load_no - 1), false) AS was_kept
    FROM hits LEFT JOIN barred ON {key("user_agent")} = ua_key
    JOIN (VALUES (1), (2), (3), (4)) AS numbers (load_no) ON {LOAD_NUMBER} <= load_no)
SELECT load_no, dataset, received_day, count(*) FILTER (is_kept) AS n_clean_hits,
       count(*) FILTER (is_old AND was_kept AND NOT is_kept) AS n_removed,
       count(*) FILTER (is_old AND is_kept AND NOT was_kept) AS n_restored
FROM states GROUP BY ALL
"""
