"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting heuristically. User-supplied files are parsed
strictly so that a malformed line is rejected instead of being read as a different user agent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strip_line_ending(line: Column | str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column | str) -> Column:
    """Split a line into unquoted fields, or return null if any field has malformed quoting."""
    terminated_line = F.concat(strip_line_ending(line), F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD}),"), 1)
    return F.when(
        terminated_line.rlike(rf"\A(?:{_FIELD},)++\z"), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
