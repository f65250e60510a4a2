"""Per-session bot signals that require hit-level data.

Functions that take ``(numbered, ordering)`` are transforms for
:func:`trafficsift.operators.sessions.apply_per_session`, as in
``apply_per_session(hits, peak_rates)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.functions.times import MICROS_PER_SECOND
from trafficsift.functions.urls import page_number, page_path, path_template
from trafficsift.operators.agents import mark_registered
from trafficsift.operators.aggregates import count_hits_per_agent, sum_hits_where
from trafficsift.operators.features import FEATURES, LABEL, session_features
from trafficsift.operators.network import enrich_network
from trafficsift.operators.ordering import SMALL_GROUP_ORDERING, Ordering
from trafficsift.operators.sessions import (
    ROLLUP_COLUMNS,
    SESSION_GAP_SECONDS,
    apply_per_session,
)
from trafficsift.operators.spans import SESSION, hit_aggregates, span_aggregates
from trafficsift.sources.scratch import materialize

EXTENDED_FEATURES = (
    *FEATURES,
    "template_entropy",
    "var_gap",
    "peak_per_second",
    "datacenter_share",
)

PEAK_WINDOWS = {"peak_per_second": 1, "peak_per_minute": 60}

# Round off floating-point error from summation order, so equal distributions have equal entropies.
_ENTROPY_DECIMALS = 12


def path_entropies(numbered: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute the Shannon entropy, in bits, of each session's paths and path templates."""
    path_counts = numbered.groupBy(*SESSION, page_path().alias("path")).agg(
        F.count("page_url").alias("n")
    )
    template_stats = path_counts.groupBy(
        *SESSION, path_template("path").alias("template")
    ).agg(
        F.sum("n").alias("n"),
        _sum_n_log_n().alias("path_mass"),
        F.count("path").alias("n_paths"),
    )
    path_entropy = _entropy(F.sum("path_mass"), F.sum("n_paths"))
    template_entropy = F.least(
        _entropy(_sum_n_log_n(), F.count("template")), path_entropy
    )
    return template_stats.groupBy(*SESSION).agg(
        path_entropy.alias("path_entropy"), template_entropy.alias("template_entropy")
    )


def gap_statistics(numbered: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute the count, mean and sample variance of each session's inter-hit gaps, in seconds.

    Sums use integer microseconds, so evenly spaced hits have a variance of exactly 0.
    """
    lagged = ordering.previous(numbered.select(*SESSION, "ts"), SESSION, ["ts"], "ts")
    sums = lagged.groupBy(*SESSION).agg(
        *(expr.alias(name) for name, expr in _gap_aggregates().items())
    )
    mean = F.try_divide("total", "n_gaps") / MICROS_PER_SECOND
    return sums.select(
        *SESSION, "n_gaps", mean.alias("mean_gap"), _gap_variance().alias("var_gap")
    )


def peak_rates(
    numbered: DataFrame, ordering: Ordering, windows: dict[str, int] = PEAK_WINDOWS
) -> DataFrame:
    """Compute each session's peak hit count over half-open sliding windows, sized in seconds.

    Small sessions use a rolling count. For large sessions, each hit emits +1 at its timestamp and
    -1 one window length later. The peak is the maximum running total of these deltas, which
    avoids a window function over the whole session.
    """
    if ordering is SMALL_GROUP_ORDERING:
        hit_times = numbered.select(*SESSION, F.unix_micros("ts").alias("micros"))
        rolling_counts = hit_times.withColumns(
            {name: _rolling_hit_count(windows[name]) for name in windows}
        )
        return rolling_counts.groupBy(*SESSION).agg(
            *(F.max(name).alias(name) for name in windows)
        )

    def build_delta_event(offset: int) -> Column:
        deltas = (
            F.lit((offset == 0) - (offset == windows[name])).alias(name)
            for name in windows
        )
        return F.struct(
            (F.unix_micros("ts") + offset * MICROS_PER_SECOND).alias("at"), *deltas
        )

    events = F.array(
        *(build_delta_event(offset) for offset in sorted({0, *windows.values()}))
    )
    net_deltas = (
        numbered.select(*SESSION, F.inline(events))
        .groupBy(*SESSION, "at")
        .agg(*(F.sum(name).alias(name) for name in windows))
    )
    totals = ordering.running_totals(net_deltas, SESSION, ["at"], *windows)
    return totals.groupBy(*SESSION).agg(
        *(F.max(f"{name}_so_far").alias(name) for name in windows)
    )


def product_walks(numbered: DataFrame, ordering: Ordering) -> DataFrame:
    """Count each session's product hits and find its longest run of consecutive product numbers.

    Sessions without product pages are omitted.
    """
    order_by = ["ts", "hit_id"]
    product_hits = numbered.select(*SESSION, *order_by, page_number().alias("number"))
    product_hits = product_hits.where(F.col("number").isNotNull()).distinct()
    with_run_starts = ordering.previous(
        product_hits, SESSION, order_by, "number"
    ).withColumn(
        "starts",
        F.when(F.col("number") == F.col("previous_number") + 1, 0).otherwise(1),
    )
    with_run_ids = ordering.running_totals(with_run_starts, SESSION, order_by, "starts")
    run_lengths = with_run_ids.groupBy(*SESSION, "starts_so_far").count()
    return run_lengths.groupBy(*SESSION).agg(
        F.sum("count").alias("n_product_hits"), F.max("count").alias("longest_walk")
    )


def find_mixed_agent_sessions(
    hits: DataFrame, registered_keys: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return sessions with multiple agent keys, whose label can miss registered agents' hits."""
    agent_counts = apply_per_session(
        hits, lambda numbered, _: count_hits_per_agent(numbered, *SESSION), gap
    )
    agents = mark_registered(agent_counts, registered_keys)
    sessions = agents.groupBy("session_id").agg(
        F.count_distinct(F.nullif("ua_key", F.lit(""))).alias("n_agent_keys"),
        F.sum("n_hits").alias("n_hits"),
        sum_hits_where("is_registered").alias("n_registered_hits"),
        F.max_by("is_registered", "user_agent").cast("int").alias(LABEL),
    )
    return sessions.where(F.col("n_agent_keys") > 1)


def extended_features(
    hits: DataFrame, ip_ranges: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the session rollup with all :data:`EXTENDED_FEATURES`, which are never null.

    Regular visitors' hits are shuffled once. Heavy visitors' hits must be partitioned by time for
    one signal and by page for another, so they are sessionized once and materialized.
    """

    def compute_signals(numbered: DataFrame, ordering: Ordering) -> DataFrame:
        if ordering is SMALL_GROUP_ORDERING:
            return _extended_features_single_pass(numbered)
        numbered = materialize(numbered)
        gaps = gap_statistics(numbered, ordering).select(*SESSION, "var_gap")
        peaks = peak_rates(numbered, ordering, {"peak_per_second": 1})
        return (
            _summarize_by_template(numbered)
            .join(gaps, list(SESSION))
            .join(peaks, list(SESSION))
        )

    unused_cols = ("dataset", "hit_id", "client_ip", "received_at", "address", "asn")
    sessions = apply_per_session(
        enrich_network(hits, ip_ranges).drop(*unused_cols), compute_signals, gap
    )
    return session_features(sessions).fillna({"var_gap": 0.0})


def _rolling_hit_count(seconds: int) -> Column:
    """Count the session's hits in the trailing window that ends at the row's ``micros``."""
    window_spec = Window.partitionBy(*SESSION).orderBy("micros")

    def count_hits_until(offset_micros: int) -> Column:
        return F.count("*").over(
            window_spec.rangeBetween(Window.unboundedPreceding, offset_micros)
        )

    return count_hits_until(0) - count_hits_until(-seconds * MICROS_PER_SECOND)


def _extended_features_single_pass(numbered: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*SESSION).orderBy("micros")
    windowed = numbered.withColumn("micros", F.unix_micros("ts")).withColumns(
        {
            "previous_ts": F.lag("ts").over(window_spec),
            "in_last_second": _rolling_hit_count(1),
        }
    )
    gap_aggs = {name: (expr, F.sum) for name, expr in _gap_aggregates().items()}
    sessions = _summarize_by_template(
        windowed, peak=(F.max("in_last_second"), F.max), **gap_aggs
    )
    signals = {"var_gap": _gap_variance(), "peak_per_second": F.col("peak")}
    return sessions.withColumns(signals).drop("peak", *gap_aggs)


def _summarize_by_template(
    enriched_hits: DataFrame, **extra_aggs: tuple[Column, Callable]
) -> DataFrame:
    """Roll up sessions with template entropy and datacenter share in one pass over the URLs.

    Each URL maps to one template, so distinct page counts are additive across templates. Each
    value in ``extra_aggs`` pairs a per-template aggregate with the function that merges it.
    """
    template_stats = enriched_hits.groupBy(
        *SESSION, path_template(page_path()).alias("template")
    ).agg(
        *hit_aggregates(),
        F.count_distinct("page_url").alias("unique_pages"),
        F.count("page_url").alias("n"),
        F.count_if("is_datacenter").alias("n_hosted"),
        *(expr.alias(name) for name, (expr, _) in extra_aggs.items()),
    )
    sessions = template_stats.groupBy(*SESSION).agg(
        *span_aggregates(),
        F.sum("unique_pages").alias("unique_pages"),
        _entropy(_sum_n_log_n(), F.count("template")).alias("template_entropy"),
        (F.sum("n_hosted") / F.sum("n_hits")).alias("datacenter_share"),
        *(merge(name).alias(name) for name, (_, merge) in extra_aggs.items()),
    )
    signals = ("template_entropy", "datacenter_share", *extra_aggs)
    return sessions.select(*ROLLUP_COLUMNS, "session_no", *signals)


def _gap_aggregates() -> dict[str, Column]:
    gap_micros = F.unix_micros("ts") - F.unix_micros("previous_ts")
    gap_decimal = gap_micros.cast("decimal(13, 0)")
    return {
        "n_gaps": F.count(gap_micros),
        "total": F.sum(gap_micros),
        "squares": F.sum(gap_decimal * gap_decimal),
    }


def _gap_variance() -> Column:
    n = F.col("n_gaps")
    total = F.col("total").cast("decimal(18, 0)")
    numerator = (n * F.col("squares") - total * total).cast("double")
    return F.when(n > 1, numerator / n / (n - 1) / MICROS_PER_SECOND**2)


def _sum_n_log_n() -> Column:
    """Sum n * log2(n), where column ``n`` holds each value's frequency."""
    return F.sum(F.col("n") * F.log2("n"))


def _entropy(n_log_n_sum: Column, n_distinct: Column) -> Column:
    bits = F.log2(F.sum("n")) - n_log_n_sum / F.sum("n")
    return F.when(n_distinct > 1, F.round(bits, _ENTROPY_DECIMALS)).otherwise(0.0)
