"""What the queries in :mod:`trafficsift.plans.sessions` return, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    HITS,
    IS_REGISTERED,
    KNOWN_BOTS,
    LABELS,
    LOAD_NUMBER,
    NETWORK_ENRICHED_HITS,
    PAGE_PATH,
    SHOP_SESSIONS,
    key,
    sessions,
)

_FEATURES = """n_hits, duration_seconds, unique_pages, hits_per_second_peak, interaction_ratio,
    pages_per_hit, referrer_missing, single_hit_session"""

_ENTROPIES = f"""
entropies AS (
    SELECT session_id, entropy({PAGE_PATH}) AS path_entropy,
           entropy(regexp_replace({PAGE_PATH}, '[0-9]+', '0', 'g')) AS template_entropy
    FROM numbered GROUP BY session_id)"""

_GAPS = """
gaps AS (
    SELECT session_id, count(micros) AS n_gaps, avg(micros) / 1e6 AS mean_gap,
           var_samp(micros) / 1e12 AS var_gap
    FROM (SELECT session_id,
                 epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY ts)
                     AS micros
          FROM numbered)
    GROUP BY session_id)"""

_PEAKS = """
peaks AS (
    SELECT session_id, max(in_second) AS peak_per_second, max(in_minute) AS peak_per_minute
    FROM (SELECT session_id,
                 count(*) OVER (by_time RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING)
                     AS in_second,
                 count(*) OVER (by_time RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
                     AS in_minute
          FROM numbered WINDOW by_time AS (PARTITION BY session_id ORDER BY epoch_us(ts)))
    GROUP BY session_id)"""

SESSIONIZE = f"""
WITH {SHOP_SESSIONS} SELECT hit_id, visitor_id, ts, gap_seconds, session_id FROM numbered
"""

SESSION_ROLLUP = f"WITH {SHOP_SESSIONS} FROM rolled_up"

SESSION_FEATURES = f"WITH {SHOP_SESSIONS} SELECT session_id, {_FEATURES} FROM sessions"

LABEL_SESSIONS = f"WITH {SHOP_SESSIONS}, {KNOWN_BOTS}, {LABELS} FROM labels"

SUSPICIOUS_SESSIONS = f"""
WITH {SHOP_SESSIONS}
SELECT session_id, visitor_id, session_start, n_hits, duration_seconds
FROM sessions WHERE duration_seconds < 0 OR duration_seconds > 9000
"""

_DESCRIBE_TEMPLATE = """
SELECT '{0}' AS column_name, count(x) AS n_sessions, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT {0}::DOUBLE AS x FROM sessions)"""

_NUMERIC_COLUMNS = """n_hits duration_seconds unique_pages n_clicks n_cart_adds
    hits_per_second_peak interaction_ratio pages_per_hit""".split()

DESCRIBE_SESSIONS = f"""
WITH {SHOP_SESSIONS} {" UNION ALL ".join(map(_DESCRIBE_TEMPLATE.format, _NUMERIC_COLUMNS))}
"""

SESSIONS_ALL_SITES = f"""
WITH {HITS}, {sessions("hits")}
FROM rolled_up JOIN (
    SELECT session_id, count(DISTINCT dataset)::INT AS n_datasets FROM numbered GROUP BY 1)
USING (session_id)
"""

SESSION_GAP_SWEEP = f"""
WITH {HITS},
timeouts AS (SELECT unnest([300, 900, 1800, 3600, 7200]) AS timeout),
{sessions("shop, timeouts", gap="timeout", within="visitor_id, timeout")}
SELECT timeout AS gap_seconds, count(session_id) AS n_sessions,
       count(*) FILTER (n_hits = 1) AS n_single_hit, max(n_hits) AS max_hits,
       avg(duration_seconds) AS mean_duration_seconds
FROM timeouts LEFT JOIN sessions USING (timeout) GROUP BY timeout
"""

INCREMENTAL_SESSIONS = f"""
WITH {SHOP_SESSIONS}
SELECT * EXCLUDE (session_id)
FROM rolled_up JOIN (SELECT session_id, max({LOAD_NUMBER}) AS last_load FROM numbered GROUP BY 1)
USING (session_id)
"""

MIXED_AGENT_SESSIONS = f"""
WITH {SHOP_SESSIONS}, {KNOWN_BOTS}, {LABELS}
SELECT session_id, count(DISTINCT nullif({key("user_agent")}, '')) AS n_agent_keys,
       count(*) AS n_hits, count(*) FILTER ({IS_REGISTERED}) AS n_registered_hits, known_bot_by_ua
FROM numbered JOIN labels USING (session_id)
GROUP BY session_id, known_bot_by_ua HAVING n_agent_keys >= 2
"""

PATH_ENTROPY = f"WITH {SHOP_SESSIONS}, {_ENTROPIES} FROM entropies"

INTER_HIT_STATS = f"WITH {SHOP_SESSIONS}, {_GAPS} FROM gaps"

PEAK_HIT_RATE = f"WITH {SHOP_SESSIONS}, {_PEAKS} FROM peaks"

SEQUENTIAL_WALKS = f"""
WITH {SHOP_SESSIONS},
products AS (
    SELECT DISTINCT session_id, ts, hit_id,
           try_cast(regexp_extract({PAGE_PATH}, '/product/([0-9]{{1,9}})$', 1) AS BIGINT) AS number
    FROM numbered WHERE number IS NOT NULL),
steps AS (
    SELECT *, number IS DISTINCT FROM lag(number) OVER in_order + 1 AS starts
    FROM products WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, hit_id)),
walks AS (
    SELECT session_id, sum(starts::INT) OVER (PARTITION BY session_id ORDER BY ts, hit_id) AS walk
    FROM steps)
SELECT session_id, sum(n)::BIGINT AS n_product_hits, max(n) AS longest_walk
FROM (SELECT session_id, walk, count(*) AS n FROM walks GROUP BY ALL) GROUP BY session_id
"""

EXTENDED_FEATURES = f"""
WITH {HITS}, {NETWORK_ENRICHED_HITS}, {sessions("located")}, {KNOWN_BOTS}, {LABELS}, {_ENTROPIES}, {_GAPS}, {_PEAKS},
hosting AS (
    SELECT session_id, count(*) FILTER (is_datacenter) / count(*) AS datacenter_share
    FROM numbered GROUP BY session_id)
SELECT session_id, {_FEATURES}, template_entropy, coalesce(var_gap, 0) AS var_gap,
       peak_per_second, datacenter_share, known_bot_by_ua
FROM sessions JOIN entropies USING (session_id) JOIN gaps USING (session_id)
JOIN peaks USING (session_id) JOIN hosting USING (session_id) JOIN labels USING (session_id)
"""
