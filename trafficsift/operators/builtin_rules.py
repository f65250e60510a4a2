"""Built-in rule packs that do not require a rule table."""

from __future__ import annotations

from trafficsift.operators.rules import Rule, RulePack

# The always-on keyword patterns, separated by whitespace: crawler terms, HTTP clients, automation
# tools, monitors, API tools, scanners, link previews, site checks and consent scanners.
_KEYWORD_PATTERNS = r"""
    bot\b \bbots\b crawl spider scrap slurp fetcher archiver curl/ \bwget\b python-requests
    python-urllib aiohttp httpx go-http-client okhttp axios node-fetch got\s*\( \bbun/ \bdeno/
    java/\d apache-httpclient libwww-perl guzzlehttp restsharp scrapy selenium phantomjs
    headlesschrome puppeteer playwright lighthouse pagespeed gtmetrix pingdom uptime statuscake
    postmanruntime insomnia powershell winhttp zgrab masscan facebookexternalhit whatsapp
    telegrambot discordbot slackbot preview validator monitoring healthcheck onetrust cookiebot
    usercentrics trustarc osano didomi termly
"""
KEYWORDS = RulePack.of("regex", _KEYWORD_PATTERNS.split())

# Known false positives: consumer phones, apps and appliances whose names contain "bot".
ALLOWLIST = RulePack.of("allowlist", ["cubot", "abbott", "botim", r"robot\s*vacuum"])

# Training crawlers, fetches on behalf of a user, and crawlers for an AI product's search index.
AI_CATEGORIES = ("AI Data Scraper", "AI Assistant", "AI Search Crawler")

# User-agent tokens of well-known crawlers, as space-separated patterns by category.
_AGENT_TOKENS_BY_CATEGORY = {
    "AI Assistant": (
        "ChatGPT-User Claude-User Perplexity-User MistralAI-User DuckAssistBot meta-externalfetcher"
    ),
    "AI Data Scraper": (
        "GPTBot ClaudeBot CCBot Bytespider meta-externalagent Applebot-Extended Diffbot omgili"
    ),
    "AI Search Crawler": "OAI-SearchBot Claude-SearchBot PerplexityBot Amazonbot YouBot",
    "Search bot": (
        r"Googlebot bingbot Yahoo!\sSlurp DuckDuckBot Baiduspider YandexBot Applebot SeznamBot"
    ),
    "SEO crawler": "AhrefsBot SemrushBot MJ12bot DotBot",
    "Link preview": "facebookexternalhit Twitterbot LinkedInBot Slackbot Discordbot TelegramBot",
    "Site monitor": "UptimeRobot Pingdom StatusCake Chrome-Lighthouse GTmetrix",
}
_CATEGORY_BY_AGENT_TOKEN = {
    token: category
    for category, tokens in _AGENT_TOKENS_BY_CATEGORY.items()
    for token in tokens.split()
}
STARTER_CATALOG = RulePack(
    "catalog",
    tuple(
        Rule(position, *rule)
        for position, rule in enumerate(_CATEGORY_BY_AGENT_TOKEN.items(), 1)
    ),
)
