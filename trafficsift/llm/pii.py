"""Detect and mask personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum filters them, and context
words raise or lower their confidence score. Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.columns import document_text, unique_column_name

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.25

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

_RESULT_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double>>, masked string"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": "float64"}
)
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type. ``score`` is the base confidence of a validated span.

    The score increases by :data:`SUPPORT` if a ``supporting`` word occurs within
    :data:`CONTEXT_CHARS` characters, and decreases by :data:`DOUBT` if a ``doubting`` word does.
    Texts that contain none of the characters in ``needs`` are skipped.
    """

    kind: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    supporting: str = ""
    doubting: str = ""
    needs: str = string.digits

    def find(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield non-overlapping validated spans as ``(kind, start, end, score)``."""
        if not any(map(text.__contains__, self.needs)):
            return
        prev_end = 0
        for start, end in self.propose(text):
            if start >= prev_end and self.confirm(text[start:end]):
                prev_end = end
                yield self.kind, start, end, self._score_at(text, start, end)

    def _score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_CONTEXT_WORD.findall(context.lower()))
        has_positive = not words.isdisjoint(self.supporting.split())
        has_negative = not words.isdisjoint(self.doubting.split())
        return round(
            min(
                max(self.score + SUPPORT * has_positive - DOUBT * has_negative, 0.0),
                1.0,
            ),
            6,
        )


def regex_span_finder(pattern: str) -> SpanFinder:
    """Build a span finder that yields the leftmost non-overlapping matches of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address spans.

    The domain is matched first, as trying every local-part start is quadratic on long letter runs.
    """
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _find_iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each IBAN match, then its shorter prefixes, as trailing groups may be unrelated text."""
    for match in _IBAN.finditer(text):
        start, end = match.span()
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _extract_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def _is_card(span: str) -> bool:
    return 12 <= len(digits := _extract_digits(span)) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    return 15 <= len(iban := span.replace(" ", "")) <= 34 and passes_mod97(iban)


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon téléphone teléfono"
_IDENTIFIER_WORDS = "order invoice serial tracking isbn sku part"

# The first five types score high enough to meet the default threshold regardless of context.
RECOGNIZERS = (
    Recognizer("email", _find_email_spans, bool, 0.9, "email mail contact", needs="@"),
    Recognizer(
        "ip",
        regex_span_finder(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.75,
        "ip address host server client",
        "version release build section",
    ),
    Recognizer(
        "card",
        regex_span_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.8,
        "card credit debit visa mastercard amex karte carte tarjeta",
        _IDENTIFIER_WORDS,
    ),
    Recognizer(
        "phone",
        regex_span_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.75,
        _PHONE_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        _find_iban_spans,
        _is_iban,
        0.85,
        "iban account bank konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        regex_span_finder(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        "ip ipv address host server client",
        "fingerprint checksum",
        needs=":",
    ),
    Recognizer(
        "ssn",
        regex_span_finder(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "ssn social security taxpayer",
        _IDENTIFIER_WORDS,
        needs="-",
    ),
    Recognizer(
        "local_phone",
        regex_span_finder(
            r"(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])"
        ),
        _is_phone,
        0.4,
        _PHONE_WORDS,
        _IDENTIFIER_WORDS,
        needs="-",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans`` and ``masked``, the text with each span replaced by its ``<kind>``.

    Each span has ``kind``, ``start``, ``end`` (code point offsets, end exclusive) and ``score``.
    Spans are sorted by start, then in the order of ``recognizers``. Spans of different kinds may
    overlap, in which case they are merged for masking. Each row is scanned independently and in
    full; a null text has no spans and stays null.
    """

    def scan_text(text: str) -> tuple[list[tuple], str | None]:
        matches = (span for recognizer in recognizers for span in recognizer.find(text))
        spans = sorted(
            (span for span in matches if span[3] >= min_score), key=lambda span: span[1]
        )
        return spans, _mask_spans(text, spans) if spans else None

    @F.arrow_udf(_RESULT_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked": pa.string()})
        return pa.array([scan_text(text.as_py()) for text in texts], result_type)

    temp_col = unique_column_name(docs, "found")
    scanned = docs.withColumn(temp_col, scan_batch(F.make_valid_utf8(document_text())))
    masked = F.coalesce(F.col(temp_col)["masked"], "text")
    return scanned.withColumns(
        {"pii_spans": F.col(temp_col)["spans"], "masked": masked}
    ).drop(temp_col)


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
