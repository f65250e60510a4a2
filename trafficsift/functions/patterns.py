"""Literal prefiltering for large sets of regular expressions.

Evaluating thousands of patterns against every user agent is too slow. However, nearly every
pattern has a *required literal*, a substring that any match must contain. A single scan finds all
such literals in a string, so only the corresponding patterns need to be evaluated.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence, Set
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ignore case, use Unicode rules for case, \b, \d and \s, and treat only \n as a line terminator.
_MATCH_FLAGS = "(?iUd)"

_CHARACTER_CLASS = r"(?:\[\^?+[^\[\]\\]+\]|\.|\\[dDsSwW])"
_LEADING_REPEAT = re.compile(
    rf"\A(?:{_CHARACTER_CLASS}\*|({_CHARACTER_CLASS})\+)(?![*+?{{])"
)
_LITERAL_PATTERN = re.compile(r"(?:[0-9A-Za-z _/;:,@=-]|\\[ -/:-@])+")

MIN_LITERAL_LENGTH = 3
MAX_LITERAL_LENGTH = 16
# A literal required by more than this many patterns, such as "compatible;", is not selective.
_COMMON_LITERAL_THRESHOLD = 10
_FAN_OUT = 6

# The only non-ASCII letters that match an ASCII letter case-insensitively:
# dotted capital I, dotless i, long s and the kelvin sign.
_ASCII_CASE_FOLDS = ("\u0130\u0131\u017f\u212a", "iisk")

_TOKEN = re.compile(
    r"""
    (   [0-9A-Za-z -]+ (?![*+?{])                            # run of plain text
      | \\[^0-9A-Za-z] | \\[dDsSwWbB]                        # escape
      | \[ \^? (?!\^?\]) (?: \\[^cQ] | [^\\\[\]] )+ \]       # flat character class
      | \( (?: \?: | (?!\?) )                                # start of a plain group
      | [^\\\[(*+?{]                                         # any other single character
    )
    ( (?: [*+?] | \{\d+,?\d*\} )* )                          # how often it repeats
    """,
    re.VERBOSE,
)
_ASCII_LITERAL = re.compile(r"(?![.^$\\\[])[ -~]+|\\(?![0-9A-Za-z])[ -~]")


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether Spark can compile the pattern. An invalid pattern would fail the whole job."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def to_search_pattern(pattern: str) -> str:
    """Prepare a pattern for a case-insensitive substring search in Spark.

    A leading repetition, as in ``[a-z]*bot``, is removed because it does not affect whether the
    search matches but makes it quadratic on long words.
    """
    return _MATCH_FLAGS + _LEADING_REPEAT.sub(r"\1", pattern)


def to_literal_text(pattern: str) -> str | None:
    """Return the literal to find in :func:`fold_case` output, or None if the pattern needs a regex."""
    return (
        pattern.replace("\\", "").lower()
        if _LITERAL_PATTERN.fullmatch(pattern)
        else None
    )


def fold_case(text: Column) -> Column:
    """Lowercase the text, mapping non-ASCII case variants of ASCII letters to ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(
        F.when(is_ascii, text).otherwise(F.translate(text, *_ASCII_CASE_FOLDS))
    )


def clues(pattern: str, avoid: Set[str] = frozenset()) -> tuple[str, ...]:
    """Extract lowercase literals such that every match of ``pattern`` contains at least one.

    Longer literals are preferred, and those in ``avoid`` are used only as a fallback. The result
    is empty if no required literal can be determined, for example because of unsupported syntax.
    Such a pattern must be evaluated against every input.
    """
    tokens = _TOKEN.findall(pattern)
    is_fully_tokenized = sum(
        len(atom) + len(quantifier) for atom, quantifier in tokens
    ) == len(pattern)
    return _parse_group_literals(iter(tokens), avoid) if is_fully_tokenized else ()


def index_by_literal(patterns: Sequence[str]) -> tuple[dict[str, list[int]], list[int]]:
    """Return pattern positions keyed by required literal, and the positions of patterns with none.

    If one literal is a prefix of another, both are indexed under the shorter one, so at most one
    indexed literal matches at any offset in a string.
    """
    pattern_literals = [clues(pattern) for pattern in patterns]
    literal_counts = Counter(
        literal for literals in pattern_literals for literal in literals
    )
    common_literals = {
        literal
        for literal, count in literal_counts.items()
        if count > _COMMON_LITERAL_THRESHOLD
    }
    pattern_literals = [
        (
            literals
            if common_literals.isdisjoint(literals)
            else clues(pattern, avoid=common_literals)
        )
        for pattern, literals in zip(patterns, pattern_literals)
    ]
    all_literals = {literal for literals in pattern_literals for literal in literals}

    def find_shortest_prefix(literal: str) -> str:
        return next(
            literal[:end]
            for end in range(1, len(literal) + 1)
            if literal[:end] in all_literals
        )

    index = defaultdict(list)
    for position, literals in enumerate(pattern_literals):
        for literal in sorted(set(map(find_shortest_prefix, literals))):
            index[literal].append(position)
    return dict(index), [
        position for position, literals in enumerate(pattern_literals) if not literals
    ]


def build_literal_scanner(literals: Iterable[str]) -> str:
    """Build a zero-width lookahead regex that captures any literal from :func:`index_by_literal`."""
    words = sorted(literals)
    if not words:
        return "((?!))"
    # These few character classes alone rule out most offsets in a user agent.
    prefix_filter = "".join(
        _build_character_class({word[i] for word in words})
        for i in range(MIN_LITERAL_LENGTH)
    )
    return f"(?={prefix_filter})(?=({_build_trie_regex(words)}))"


def find_literals(text: Column, scanner: str) -> Column:
    """Return the distinct :func:`build_literal_scanner` matches in ``text``, including overlapping ones."""
    return F.array_distinct(F.regexp_extract_all(fold_case(text), F.lit(scanner), 1))


def _parse_group_literals(
    tokens: Iterator[tuple[str, str]], avoid: Set[str]
) -> tuple[str, ...]:
    """Consume tokens to the end of the current group and select the best literals for each branch."""
    empty_candidate = ("",)
    branches = [[empty_candidate]]
    for atom, quantifier in tokens:
        candidates = branches[-1]
        if atom == ")":
            if quantifier:
                return ()
            break
        if atom == "|":
            branches.append([empty_candidate])
        elif atom.startswith("("):
            candidates += [
                _parse_group_literals(tokens, avoid) or empty_candidate,
                empty_candidate,
            ]
        elif quantifier or not _ASCII_LITERAL.fullmatch(atom):
            candidates.append(empty_candidate)
        else:
            extended_literal = candidates[-1][0] + atom.removeprefix("\\").lower()
            candidates[-1] = (extended_literal[:MAX_LITERAL_LENGTH],)

    def score_candidate(candidate: tuple[str, ...]) -> tuple[bool, bool, int]:
        min_length = min(map(len, candidate))
        return min_length >= MIN_LITERAL_LENGTH, avoid.isdisjoint(candidate), min_length

    best_literals = [
        literal
        for candidates in branches
        for literal in max(candidates, key=score_candidate)
    ]
    return (
        tuple(best_literals)
        if min(map(len, best_literals)) >= MIN_LITERAL_LENGTH
        else ()
    )


def _build_trie_regex(words: list[str]) -> str:
    """Build a regex that matches any of the sorted words, comparing each common prefix only once."""
    if len(words) == 1:
        return re.escape(words[0])
    chars, branches = [], []
    for char, group in groupby(words, key=lambda word: word[0]):
        chars.append(char)
        branches.append(
            re.escape(char) + _build_trie_regex([word[1:] for word in group])
        )
    if len(branches) > 2 * _FAN_OUT:
        # Alternatives are tried sequentially, so guard each chunk with a first-character lookahead.
        chunks = (
            slice(start, start + _FAN_OUT)
            for start in range(0, len(branches), _FAN_OUT)
        )
        branches = [
            f"(?={_build_character_class(chars[chunk])})(?:{'|'.join(branches[chunk])})"
            for chunk in chunks
        ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _build_character_class(chars: Iterable[str]) -> str:
    return f"[{re.escape(''.join(sorted(chars)))}]"
