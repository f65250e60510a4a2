"""Find benchmark passages in training documents by winnowing. Runs entirely in the JVM.

Winnowing selects the minimum k-gram hash in each window of words (Schleimer, Wilkerson and Aiken,
2003). A window shared by two texts has the same minimum hash in both, so joining on these
fingerprints has no false negatives. Each candidate match is extended to its enclosing windows and
verified word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.columns import (
    enrich_documents,
    ascii_lower,
    document_key,
    document_text,
    index_range,
    let,
    word_count,
)
from trafficsift.llm.workspace import workspace
from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import materialize

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSITION_BITS = 31
_BITMAP_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Flag the word spans in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of
    an item, or the entire item if it is shorter. Words are runs of letters and digits, with ASCII
    letters lowercased. ``gram``, the number of words per hash, affects only performance. Adds
    ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``hit_spans``: maximal runs of
    matched words, zero-based and end-exclusive.

    Null and empty texts in either input have no words. Items with a null id still match but are
    omitted from ``item_ids``, and duplicate items count once. Each document row is evaluated on
    its own text.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    with workspace(docs.sparkSession) as persist_result:
        windows = materialize(_benchmark_windows(benchmark, window, gram))
        lengths = [row.length for row in windows.select("length").distinct().collect()]
        fingerprints = _document_fingerprints(docs, lengths or [window], window, gram)
        doc_matches = persist_result(
            _aggregate_by_document(
                _extend_matches(_prefilter_fingerprints(fingerprints, windows), windows)
            )
        )

    def build_columns(row: Column) -> dict[str, Column]:
        return {
            "n_hit": F.zeroifnull(row["n_hit"]),
            "item_ids": F.coalesce(row["item_ids"], F.array()),
            "hit_spans": F.coalesce(row["hit_spans"], F.array()),
        }

    docs_with_counts = docs.withColumn("n_words", word_count(_WORD))
    return enrich_documents(
        docs_with_counts, document_key(), doc_matches, build_columns
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(document_text()), F.lit(_WORD), 0)


def _positional_hashes(words: Column, gram: Column) -> Column:
    """Pack each k-gram's hash (high bits) and position (low bits), so ties resolve leftmost."""

    def hash_at(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(F.slice(words, pos + 1, gram)), _POSITION_BITS) + pos
        )

    return F.transform(index_range(F.size(words) - gram + 1), hash_at)


def _sliding_minima(hashes: Column, width: Column) -> Column:
    def compute_minima(values: Column) -> Column:
        starts = index_range(F.size(values) - width + 1)
        return F.transform(
            starts, lambda start: F.array_min(F.slice(values, start + 1, width))
        )

    return let(hashes, compute_minima)


def _fingerprint() -> Column:
    return F.shiftrightunsigned("mark", _POSITION_BITS).alias("fingerprint")


def _position() -> Column:
    return F.col("mark").bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each window's ``passage``, ``length``, fingerprint and k-gram offset (``lead``)."""
    items = benchmark.select("item_id", _words().alias("words")).where(
        F.size("words") > 0
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    item_gram = F.least("length", F.lit(gram))
    minima = _sliding_minima(
        _positional_hashes(F.col("words"), item_gram), F.col("length") - item_gram + 1
    )
    windows = items.select("*", F.posexplode(minima).alias("start", "mark")).select(
        "item_id",
        "length",
        _fingerprint(),
        (_position() - F.col("start")).alias("lead"),
        F.array_join(F.slice("words", F.col("start") + 1, "length"), " ").alias(
            "passage"
        ),
    )
    return windows.distinct()


def _document_fingerprints(
    docs: DataFrame, lengths: list[int], window: int, gram: int
) -> DataFrame:
    """Return fingerprints covering all windows of the given lengths, with their context words."""
    widths = {min(n, gram): n - min(n, gram) + 1 for n in sorted(lengths, reverse=True)}
    minima_per_gram = [
        F.array_distinct(
            _sliding_minima(_positional_hashes(F.col("words"), F.lit(k)), F.lit(width))
        )
        for k, width in widths.items()
    ]
    tokenized = docs.select(document_key().alias("key"), _words().alias("words"))
    context_start = F.greatest(_position() - (window - gram), F.lit(0))
    return tokenized.select(
        "*", F.explode(F.concat(*minima_per_gram)).alias("mark")
    ).select(
        "key",
        _fingerprint(),
        _position().alias("position"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window - gram).alias("context"),
    )


def _prefilter_fingerprints(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter fingerprints against a broadcast bitmap of the benchmark before any shuffle.

    The bitmap has at most ``_BITMAP_WORDS`` rows, regardless of the benchmark size.
    """
    slot = (F.shiftright("fingerprint", 6) % _BITMAP_WORDS).alias("slot")
    bit = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = windows.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    joined = fingerprints.select("*", slot).join(F.broadcast(bitmap), "slot")
    return joined.where(F.col("bits").bitwiseAND(bit) != 0).select(fingerprints.columns)


def _extend_matches(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend fingerprint matches to full windows and verify them against the benchmark.

    Each match is extended once per offset and length, however many items share the fingerprint.
    """
    alignments = windows.select("fingerprint", "lead", "length").distinct()
    start = F.col("position") - F.col("lead")
    passage = F.slice(
        "context", F.greatest(start - F.col("context_start"), F.lit(0)) + 1, "length"
    )
    candidates = lookup(fingerprints, alignments, "fingerprint", how="inner").where(
        start >= 0
    )
    candidates = candidates.select(
        "key", start.alias("start"), F.array_join(passage, " ").alias("passage")
    )
    return lookup(
        candidates,
        windows.select("passage", "length", "item_id"),
        "passage",
        how="inner",
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    doc_matches = matches.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.transform(
        "windows", lambda w: F.sequence(w["start"], w["start"] + w["length"] - 1)
    )
    doc_matches = doc_matches.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(positions)))
    )
    starts = F.filter("hit", lambda pos, i: ~F.get("hit", i - 1).eqNullSafe(pos - 1))
    ends = F.filter("hit", lambda pos, i: ~F.get("hit", i + 1).eqNullSafe(pos + 1))
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
    n_hit = F.size("hit").cast("long")
    return doc_matches.select(
        "key", n_hit.alias("n_hit"), "item_ids", spans.alias("hit_spans")
    )
