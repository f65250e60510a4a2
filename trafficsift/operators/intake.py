"""Parse and validate CSV files supplied by users and external systems.

The parsers take ``lines``: one row per line, with ``line_no`` (1 is the header) and
``line_text``, as returned by :func:`trafficsift.sources.csv_files.read_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.agents import agent_key
from trafficsift.functions.csv_lines import csv_fields, strip_line_ending
from trafficsift.functions.patterns import is_valid_pattern
from trafficsift.operators.joins import lookup
from trafficsift.operators.rules import evaluate_once
from trafficsift.sources.csv_files import DELTA_LAYOUT

TEMP_FILE_SUFFIX = ".tmp"


def parse_agent_records(lines: DataFrame, column: str = "user_agent") -> DataFrame:
    """Parse each data line, adding ``user_agent`` and a validation ``status``.

    The column position is read from each file's header. The status is ``ok``, ``empty`` for a line
    without an agent, ``malformed``, or ``no_column`` if the header lacks the column.
    """
    column_names = csv_fields(F.regexp_replace("line_text", "^\ufeff", ""))
    headers = _filter_header_lines(lines).select(
        "file_name",
        F.array_size(column_names).alias("n_columns"),
        F.array_position(column_names, column).cast("int").alias("place"),
    )
    records = lookup(_parse_data_lines(lines), headers, "file_name")
    agent = F.get("fields", F.col("place") - 1)
    status = (
        F.when(F.coalesce("place", F.lit(0)) == 0, "no_column")
        .when(~F.array_size("fields").eqNullSafe(F.col("n_columns")), "malformed")
        .when(agent == "", "empty")
        .otherwise("ok")
    )
    return records.select(
        *lines.columns,
        status.alias("status"),
        F.when(status == "ok", agent).alias("user_agent"),
    )


def parse_delta_records(lines: DataFrame) -> DataFrame:
    """Parse completed delta files, adding ``user_agent``, ``category`` and ``status`` per line.

    The status is ``ok`` or a rejection reason: ``header_drift`` for every line of a file with an
    unexpected header, otherwise ``malformed``, ``bad_flag`` or ``blank_agent``.
    """
    completed_lines = lines.where(~F.col("file_name").endswith(TEMP_FILE_SUFFIX))
    headers = _filter_header_lines(completed_lines).select(
        "file_name",
        (strip_line_ending("line_text") == DELTA_LAYOUT.header).alias("has_header"),
    )
    agent, flag, category = (F.get("fields", index) for index in range(3))
    status = (
        F.when(~F.col("has_header").eqNullSafe(True), "header_drift")
        .when(~F.array_size("fields").eqNullSafe(3), "malformed")
        .when(flag != "1", "bad_flag")
        .when(agent_key(agent) == "", "blank_agent")
        .otherwise("ok")
    )
    return lookup(_parse_data_lines(completed_lines), headers, "file_name").select(
        *lines.columns,
        status.alias("status"),
        agent.alias("user_agent"),
        category.alias("category"),
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`parse_delta_records`, each with its ``reason``."""
    rejected = records.where(F.col("status") != "ok")
    return rejected.select(
        "file_name", "line_no", "line_text", F.col("status").alias("reason")
    )


def deduplicate_delta_records(records: DataFrame) -> DataFrame:
    """Return the earliest valid :func:`parse_delta_records` row per agent key for registration."""
    record_struct = F.struct("uploaded_at", "line_id", "user_agent", "category")
    accepted = records.where(F.col("status") == "ok")
    earliest = accepted.groupBy(agent_key().alias("ua_key")).agg(
        F.min(record_struct).alias("first")
    )
    return earliest.select(
        "first.user_agent",
        "first.category",
        F.col("first.uploaded_at").alias("registered_at"),
    )


def parse_pattern_records(lines: DataFrame) -> DataFrame:
    """Each line of an ``n,regex_pattern[,category]`` file with its fields and a ``status``.

    The header says whether there are categories. The status is ``ok``, ``malformed``, ``empty``
    (the pattern would match every agent) or ``invalid`` (it would fail the job).
    """
    has_categories = F.get(csv_fields("line_text"), 2).eqNullSafe("category")
    n_fields = 2 if _filter_header_lines(lines).where(has_categories).isEmpty() else 3
    number, pattern, category = (F.get("fields", index) for index in range(3))
    is_well_formed = (F.array_size("fields") == n_fields) & number.rlike(
        r"\A[0-9]{1,9}\z"
    )
    status = F.when(pattern == "", "empty").when(is_valid_pattern(pattern), "ok")
    return _parse_data_lines(lines).select(
        "line_no",
        "line_text",
        F.when(is_well_formed, status.otherwise("invalid"))
        .otherwise("malformed")
        .alias("status"),
        F.when(is_well_formed, number.try_cast("int")).alias("n"),
        F.when(is_well_formed, pattern).alias("regex_pattern"),
        F.when(is_well_formed, category).alias("category"),
    )


def to_rule_table(records: DataFrame, detector: str) -> DataFrame:
    """Convert valid :func:`parse_pattern_records` rows to rules, prioritized by line order."""
    return records.where(F.col("status") == "ok").select(
        F.lit(detector).alias("detector"),
        (F.col("line_no") - 1).cast("int").alias("priority"),
        "regex_pattern",
        "category",
    )


def _filter_header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1)


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.where(F.col("line_no") > 1)
    return data_lines.withColumn("fields", evaluate_once(csv_fields("line_text")))
