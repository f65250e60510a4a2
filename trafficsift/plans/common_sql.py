"""Common table expressions (CTEs) shared by the DuckDB reference SQL for the predefined queries.

The reference SQL defines expected results and favours simplicity over scalability. It expects each
warehouse table to be available as a view of the same name, and the session time zone to be UTC.
"""

from __future__ import annotations

import re

# The library's keyword and allowlist patterns, duplicated so tests catch a mistake in either copy.
_KEYWORDS = r"""
    bot\b \bbots\b crawl spider scrap slurp fetcher archiver curl/ \bwget\b python-requests
    python-urllib aiohttp httpx go-http-client okhttp axios node-fetch got\s*\( \bbun/ \bdeno/
    java/\d apache-httpclient libwww-perl guzzlehttp restsharp scrapy selenium phantomjs
    headlesschrome puppeteer playwright lighthouse pagespeed gtmetrix pingdom uptime statuscake
    postmanruntime insomnia powershell winhttp zgrab masscan facebookexternalhit whatsapp
    telegrambot discordbot slackbot preview validator monitoring healthcheck onetrust cookiebot
    usercentrics trustarc osano didomi termly
"""
_ALLOWLIST = r"cubot abbott botim robot\s*vacuum"


def key(user_agent: str) -> str:
    """Build the user agent key expression.

    DuckDB lacks Unicode's special casing rules for dotted I and final sigma.
    """
    return f"lower(trim({user_agent}, ' '))"


def _pack_to_regex(pack: str) -> str:
    """Join a pack into one regex, replacing DuckDB's ASCII-only shorthands with Unicode classes."""
    pattern = "|".join(pack.split())
    pattern = re.sub(r"(?<=\|)\\b", lambda _: r"(^|[^\pL\pN_])", pattern)
    pattern = pattern.replace(r"\b", r"($|[^\pL\pN_])")
    return pattern.replace(r"\s", r"[\s\pZ]").replace(r"\d", r"\p{Nd}")


HAS_KEYWORD = f"regexp_matches(user_agent, '{_pack_to_regex(_KEYWORDS)}', 'i')"
IS_ALLOWLISTED = f"regexp_matches(user_agent, '{_pack_to_regex(_ALLOWLIST)}', 'i')"
IS_REGISTERED = f"coalesce({key('user_agent')} IN (SELECT ua_key FROM known), false)"
IS_RECENT = "ts >= TIMESTAMPTZ '2024-01-11 00:00:00+00'"
IS_ON_TIME = "ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at"
IS_AI = "category IN ('AI Data Scraper', 'AI Assistant', 'AI Search Crawler')"
PAGE_PATH = "regexp_replace(page_url, '(?s)[?#].*', '')"
LOAD_NUMBER = "least(greatest(received_at::DATE - DATE '2024-01-26', 1), 4)::INT"
CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

_SITE_HITS_TEMPLATE = """
    SELECT '{0}' AS dataset, hit_id, ts, eventtype AS event_type, ns.id AS visitor_id,
           ns.device.useragent AS user_agent, ns.pagedetails.full_url AS page_url,
           ns.pagedetails.dom_referrer AS referrer,
           coalesce(ns.events.events_cartadd = {1}, false) AS cart_add, client_ip, received_at
    FROM {0}_hits"""

HITS = f"""
shop AS ({_SITE_HITS_TEMPLATE.format("shop", "true")}),
hits AS (
    FROM shop
    UNION ALL {_SITE_HITS_TEMPLATE.format("outlet", "1")}
    UNION ALL {_SITE_HITS_TEMPLATE.format("market", "'true'")})"""

KNOWN_BOTS = f"""
entries AS (
    SELECT entry_id, ns.bot.user_agent AS user_agent, {key("ns.bot.user_agent")} AS ua_key,
           ns.bot.category AS stored_category, registered_at
    FROM bot_registry),
known AS (SELECT DISTINCT ua_key FROM entries WHERE ua_key <> '')"""

ALL_AGENTS = """
agents AS (
    SELECT user_agent, count(*) AS n_hits FROM hits WHERE user_agent IS NOT NULL GROUP BY ALL)"""

REVIEW_VERDICTS = """
reviewed AS (
    SELECT visitor_id, lower(trim(verdict, ' ')) AS hand_verdict
    FROM visitor_reviews
    WHERE lower(trim(verdict, ' ')) IN ('bot', 'human') AND visitor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

NETWORK_ENRICHED_HITS = r"""
addressed AS (
    SELECT * EXCLUDE (octets),
           CASE WHEN list_max(octets) <= 255
                THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4]
           END AS address
    FROM (SELECT *, CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                         THEN string_split(client_ip, '.')::BIGINT[] END AS octets
          FROM hits)),
located AS (
    SELECT addressed.*, asn, is_datacenter
    FROM addressed LEFT JOIN network_ranges ON address >= ip_from AND address <= ip_to)"""


def new_agents(condition: str = IS_RECENT) -> str:
    """Build the ``agents`` CTE: the minimum user agent per unregistered key in the filtered hits."""
    return f"""
agents AS (
    SELECT {key("user_agent")} AS ua_key, min(user_agent) AS user_agent
    FROM hits
    WHERE {condition} AND {key("user_agent")} <> '' AND NOT {IS_REGISTERED}
    GROUP BY 1)"""


def matches(rules_table: str = "bot_rules", cte_name: str = "matches") -> str:
    """Build a CTE that joins each row of ``agents`` to every matching rule.

    DuckDB recompiles the regex for each pair. As a prefilter, a pattern with a required literal
    prefix is only evaluated on user agents that contain that prefix.
    """
    prefix_pattern = r"^\^?([A-Za-z ]+)[A-Za-z][^|]*(\([^()]*\))?$"
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT agents.*, detector, priority, regex_pattern, category
    FROM agents
    JOIN (SELECT *, lower(regexp_extract(regex_pattern, '{prefix_pattern}', 1)) AS opening FROM {rules_table})
      ON CASE WHEN contains(lower(user_agent), opening)
              THEN regexp_matches(user_agent, regex_pattern, 'i') END)"""


def verdicts(min_votes: int = 1, last_voter: str = "NULL") -> str:
    """Build ``matches``, ``ballots`` (pre-allowlist votes) and ``verdicts`` CTEs for ``agents``."""
    return f"""{matches()},
ballots AS (
    SELECT agents.*, {IS_ALLOWLISTED} AS allowlisted, catalog_category,
           concat_ws(',', packs, CASE WHEN {HAS_KEYWORD} THEN 'regex' END, {last_voter}) AS voters,
           CASE WHEN voters = '' THEN 0 ELSE len(string_split(voters, ',')) END::INT AS n_voters
    FROM agents LEFT JOIN (
        SELECT user_agent, string_agg(DISTINCT detector, ',' ORDER BY detector) AS packs,
               arg_min(coalesce(category, ''), priority) FILTER (detector = 'catalog')
                   AS catalog_category
        FROM matches GROUP BY user_agent) USING (user_agent)),
verdicts AS (
    SELECT *, NOT allowlisted AND n_voters >= {min_votes} AS is_bot,
           CASE WHEN allowlisted THEN 0 ELSE n_voters END AS votes,
           CASE WHEN allowlisted THEN 'allowlist' ELSE voters END AS detected_by,
           CASE WHEN is_bot THEN coalesce(catalog_category, '') ELSE '' END AS category
    FROM ballots)"""


def csv_records(table: str, *field_names: str) -> str:
    """Build CTEs that parse non-header CSV lines into ``records``, with null fields if malformed."""
    pattern = "^" + ",".join([CSV_FIELD] * len(field_names)) + "$"
    field_exprs = ", ".join(f"""CASE WHEN NOT well_formed THEN NULL
                 WHEN starts_with(parts.{name}, '"') THEN replace(parts.{name}[2:-2], '""', '"')
                 ELSE parts.{name} END AS {name}""" for name in field_names)
    return rf"""
lines AS (SELECT *, regexp_replace(line_text, '\r$', '') AS body FROM {table}),
records AS (
    SELECT * EXCLUDE (parts), {field_exprs}
    FROM (SELECT *, regexp_matches(body, '{pattern}') AS well_formed,
                 regexp_extract(body, '{pattern}', {list(field_names)}) AS parts
          FROM lines WHERE line_no > 1))"""


def sessions(
    source: str = "shop", gap: str = "1800", within: str = "visitor_id"
) -> str:
    """Build the ``numbered`` (``source`` hits with a ``session_id``) and ``sessions`` CTEs."""
    return f"""
gapped AS (
    SELECT *, (floor(epoch(ts)) - lag(floor(epoch(ts))) OVER in_order)::BIGINT AS gap_seconds
    FROM {source} WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY {within} ORDER BY ts, hit_id)),
numbered AS (
    SELECT *, visitor_id || '_' || sum(CASE WHEN gap_seconds <= {gap} THEN 0 ELSE 1 END)
                                   OVER (PARTITION BY {within} ORDER BY ts) AS session_id
    FROM gapped),
rolled_up AS (
    SELECT session_id, {within}, count(*) AS n_hits,
           min(ts) AS session_start, max(ts) AS session_end,
           count(DISTINCT page_url) AS unique_pages,
           count(*) FILTER (event_type = 'click') AS n_clicks,
           count(*) FILTER (cart_add) AS n_cart_adds,
           max(user_agent) AS useragent, max(referrer) AS referrer
    FROM numbered GROUP BY session_id, {within}),
sessions AS (
    SELECT *, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration_seconds,
           n_hits / greatest(duration_seconds, 1) AS hits_per_second_peak,
           (n_clicks + n_cart_adds) / n_hits AS interaction_ratio,
           unique_pages / n_hits AS pages_per_hit,
           coalesce(referrer, '') = '' AS referrer_missing,
           n_hits = 1 AS single_hit_session
    FROM rolled_up)"""


SHOP_SESSIONS = f"{HITS}, {sessions()}"

LABELS = f"""
labels AS (
    SELECT session_id, coalesce({key("user_agent")}, '') AS ua_key,
           {IS_REGISTERED}::INT AS known_bot_by_ua
    FROM (SELECT session_id, useragent AS user_agent FROM sessions))"""

ALL_VERDICTS = f"{HITS}, {ALL_AGENTS}, {verdicts()}"

CLASSIFIED_HITS = """
tagged AS (
    SELECT hits.*, coalesce(is_bot, false) AS is_bot, coalesce(votes, 0) AS votes,
           coalesce(detected_by, '') AS detected_by, coalesce(category, '') AS category
    FROM hits LEFT JOIN verdicts USING (user_agent))"""
