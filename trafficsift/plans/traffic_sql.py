"""What the exact queries in :mod:`trafficsift.plans.traffic` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    ALL_VERDICTS,
    HITS,
    IS_AI,
    IS_REGISTERED,
    KNOWN_BOTS,
    NETWORK_ENRICHED_HITS,
    PAGE_PATH,
    REVIEW_VERDICTS,
    CLASSIFIED_HITS,
    sessions,
)

EXCLUDE_BOT_TRAFFIC = f"""
WITH {HITS}, {KNOWN_BOTS}
SELECT dataset, hit_id, ts, visitor_id, user_agent FROM hits WHERE NOT {IS_REGISTERED}
"""

BOT_RATE = f"""
WITH {ALL_VERDICTS}, {CLASSIFIED_HITS}, {KNOWN_BOTS}
SELECT dataset, ts::DATE AS hit_day, count(*) AS n_hits,
       count(*) FILTER (is_registered) AS n_registered, count(*) FILTER (is_bot) AS n_detected,
       count(*) FILTER (is_registered OR is_bot) AS n_bot_hits,
       100 * n_bot_hits / count(*) AS bot_percent
FROM (SELECT *, {IS_REGISTERED} AS is_registered FROM tagged WHERE ts IS NOT NULL) GROUP BY 1, 2
"""

REPORTING_IMPACT = f"""
WITH {HITS}, {KNOWN_BOTS}, {REVIEW_VERDICTS},
unregistered AS (FROM shop WHERE NOT {IS_REGISTERED}),
scoped AS (
    SELECT 'all' AS scope_name, * FROM shop
    UNION ALL SELECT 'unregistered', * FROM unregistered
    UNION ALL SELECT 'reviewed', * FROM unregistered
    WHERE visitor_id NOT IN (SELECT visitor_id FROM reviewed WHERE hand_verdict = 'bot')),
{sessions("scoped", within="visitor_id, scope_name")}
SELECT scope_name, session_start::DATE AS session_day, count(*) AS n_sessions,
       count(DISTINCT visitor_id) AS n_visitors, sum(n_hits)::BIGINT AS n_hits,
       sum(n_cart_adds)::BIGINT AS n_cart_adds, avg(single_hit_session::INT) AS bounce_rate
FROM sessions GROUP BY 1, 2
"""

AI_CRAWLER_PAGES = f"""
WITH {ALL_VERDICTS}, {CLASSIFIED_HITS},
pages AS (
    SELECT category, {PAGE_PATH} AS page, count(*) AS n_hits,
           count(DISTINCT user_agent) AS n_agents
    FROM tagged WHERE {IS_AI} AND page <> '' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY category ORDER BY n_hits DESC, page)::INT AS row_rank
FROM pages QUALIFY row_rank <= 20
"""

ENRICH_NETWORK = f"""
WITH {HITS}, {NETWORK_ENRICHED_HITS} SELECT dataset, hit_id, client_ip, asn, is_datacenter FROM located
"""

NETWORK_TRAFFIC = f"""
WITH {HITS}, {NETWORK_ENRICHED_HITS}, {KNOWN_BOTS}
SELECT asn, count(*) AS n_hits, count(DISTINCT visitor_id) AS n_visitors,
       count(*) FILTER (is_registered) AS n_registered_hits,
       count(*) FILTER (is_datacenter) AS n_datacenter_hits,
       count(*) FILTER (is_datacenter AND NOT is_registered) AS n_unexplained_hits
FROM (SELECT *, {IS_REGISTERED} AS is_registered FROM located WHERE asn IS NOT NULL) GROUP BY asn
"""

VISITOR_CLUSTERS = f"""
WITH RECURSIVE {HITS}, {NETWORK_ENRICHED_HITS},
uses AS MATERIALIZED (
    SELECT DISTINCT visitor_id, address FROM located WHERE is_datacenter AND visitor_id <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT a.address AS here, b.address AS there
    FROM uses AS a JOIN uses AS b USING (visitor_id)),
reach (address, here) AS (
    SELECT here, there FROM links UNION SELECT address, there FROM reach JOIN links USING (here)),
members AS (
    FROM uses JOIN (SELECT address, min(here) AS root FROM reach GROUP BY 1) USING (address)),
clusters AS (
    SELECT root, min(visitor_id) AS cluster_id, count(DISTINCT visitor_id) AS n_visitors,
           count(DISTINCT address) AS n_addresses
    FROM members GROUP BY root)
SELECT DISTINCT visitor_id, cluster_id, n_visitors, n_addresses
FROM members JOIN clusters USING (root) WHERE n_visitors >= 2
"""
