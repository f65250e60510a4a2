"""What the queries in :mod:`trafficsift.plans.inventory` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import HITS, IS_RECENT, key

SCAN_HITS = f"WITH {HITS} SELECT * EXCLUDE (client_ip, received_at) FROM hits"

SCAN_DATASETS = f"""
WITH {HITS}
SELECT dataset, 'read' AS status, count(hit_id) AS n_hits,
       count(DISTINCT hit_id) AS n_distinct_hits, count(*) FILTER ({IS_RECENT}) AS n_recent,
       count(visitor_id) AS n_identified,
       count(*) FILTER (trim(user_agent, ' ') <> '') AS n_with_agent
FROM (VALUES ('shop'), ('outlet'), ('market')) AS sites (dataset) LEFT JOIN hits USING (dataset)
GROUP BY dataset
UNION ALL SELECT 'legacy', 'skipped', NULL, NULL, NULL, NULL, NULL
"""

_FLAG_VALUES_TEMPLATE = """
    SELECT '{0}' AS dataset, ns.events.events_cartadd::VARCHAR AS raw_value, '{1}' AS field_type,
           count(*) AS n_hits
    FROM {0}_hits GROUP BY 2"""

PROFILE_CART_FLAG = f"""
WITH counted AS (
    {_FLAG_VALUES_TEMPLATE.format("shop", "boolean")}
    UNION ALL {_FLAG_VALUES_TEMPLATE.format("outlet", "int")}
    UNION ALL {_FLAG_VALUES_TEMPLATE.format("market", "string")})
SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY n_hits DESC, raw_value NULLS FIRST)::INT
           AS row_rank,
       raw_value, field_type, n_hits,
       coalesce(raw_value = CASE field_type WHEN 'int' THEN '1' ELSE 'true' END, false) AS cart_add
FROM counted QUALIFY row_rank <= 10
"""

DISTINCT_AGENTS = f"""
WITH {HITS}
SELECT user_agent, string_agg(DISTINCT dataset, ',' ORDER BY dataset) AS datasets,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM hits WHERE {IS_RECENT} AND user_agent IS NOT NULL GROUP BY user_agent
"""

CANONICAL_AGENTS = f"""
WITH {HITS}
SELECT {key("user_agent")} AS ua_key, min(user_agent) AS user_agent,
       count(DISTINCT user_agent) AS n_spellings, count(*) AS n_hits
FROM hits WHERE {key("user_agent")} <> '' GROUP BY 1
"""
