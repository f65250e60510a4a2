"""User-agent string normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def agent_key(agent: Column | str = "user_agent") -> Column:
    """Normalize a user agent to a trimmed, lowercase key. Null becomes an empty string."""
    return F.coalesce(F.lower(F.trim(agent)), F.lit(""))


def agent_family(agent: Column | str = "user_agent") -> Column:
    """The key without versions: ``Tool/2.10 (x64)`` belongs to ``tool/#.# (#)``."""
    return F.regexp_replace(
        agent_key(agent), "(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+", "#"
    )
