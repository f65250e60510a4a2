"""Small test corpora. All text and personal data in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

NULL_ID_SORT_KEY = float("inf")

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "key_",
    "facts",
    "counts",
    "words",
    "node",
    "block",
    "row",
    "_key_hash",
    "a.b",
)

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "x"),
    (9005, "Ünïcode   ΣΑΣ İ 星星 😀\x00\x1c end"),
    (
        9006,
        "a row that comes twice, and is long enough to hold a window of fifty bytes",
    ),
    (
        9006,
        "a row that comes twice, and is long enough to hold a window of fifty bytes",
    ),
    (9006, "another text under the same id"),
    (
        None,
        "a row that comes twice, and is long enough to hold a window of fifty bytes",
    ),
    (None, "a text without an id"),
    (None, None),
    (-3, "a negative id"),
]


def documents(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition ``doc_id, text`` DataFrame with :data:`CONFLICTING_COLUMNS` added."""
    df = make_df(spark, docs, "doc_id long, text string").repartition(3)
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the conflicting columns are intact, then return ``columns`` as sorted rows."""
    records = df.toArrow().to_pylist()
    assert all(
        record[name] == "mine" for record in records for name in CONFLICTING_COLUMNS
    )
    return sort_rows(tuple(record[name] for name in columns) for record in records)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def doc_sort_key(doc_id: int | None) -> float:
    return NULL_ID_SORT_KEY if doc_id is None else doc_id


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def random_words(rng: random.Random, n_words: int) -> list[str]:
    letters = "abcdefghijklmnopé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng, rng.randint(len(words) < 2, 1)
        )
    return words


def brute_force_components(items: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each item to its connected component using an all-pairs comparison."""
    components = {item: {item} for item in items}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
