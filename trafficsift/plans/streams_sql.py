"""What the exact queries in :mod:`trafficsift.plans.streams` end up with, as DuckDB SQL."""

from trafficsift.plans.common_sql import (
    ALL_VERDICTS,
    HITS,
    IS_AI,
    IS_ON_TIME,
    IS_REGISTERED,
    KNOWN_BOTS,
    CLASSIFIED_HITS,
    sessions,
)

STREAM_CLASSIFY = f"""
WITH {ALL_VERDICTS}, {CLASSIFIED_HITS}, {KNOWN_BOTS}
SELECT dataset, hit_id, is_bot, votes, detected_by, category FROM tagged WHERE NOT {IS_REGISTERED}
"""

STREAM_BOT_RATE = f"""
WITH {ALL_VERDICTS}, {CLASSIFIED_HITS}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_hits,
       count(*) FILTER (is_bot) AS n_bot_hits, count(*) FILTER ({IS_AI}) AS n_ai_hits,
       100 * n_bot_hits / count(*) AS bot_percent
FROM tagged WHERE dataset = 'shop' AND ts IS NOT NULL GROUP BY 1
"""

STREAM_SESSIONS = f"""
WITH {HITS}, on_time AS (FROM shop WHERE {IS_ON_TIME}), {sessions("on_time")}
SELECT * EXCLUDE (session_id) FROM sessions
"""

STREAM_BURST_ALERTS = f"""
WITH {HITS}, {KNOWN_BOTS}
SELECT visitor_id, date_trunc('minute', ts) AS minute_start, count(*) AS n_hits,
       count(DISTINCT page_url) AS unique_pages
FROM shop WHERE {IS_ON_TIME} AND visitor_id IS NOT NULL AND NOT {IS_REGISTERED}
GROUP BY 1, 2 HAVING count(*) >= 20
"""
