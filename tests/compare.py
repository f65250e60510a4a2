"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trafficsift.plans import TOPICS, named_queries

QUERIES = named_queries()


def _collect_sql_statements() -> dict[str, str]:
    module_names = (f"trafficsift.plans.{topic}_sql" for topic in TOPICS)
    modules = [
        importlib.import_module(name)
        for name in module_names
        if importlib.util.find_spec(name)
    ]
    return {
        name: getattr(module, name.upper())
        for name in QUERIES
        for module in modules
        if hasattr(module, name.upper())
    }


SQL_STATEMENTS = _collect_sql_statements()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(statement, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


# Force small inputs through the large-scale code paths: many blocks and no broadcast joins.
LARGE_SCALE_CONF = {
    "spark.trafficsift.heavyVisitorHits": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(value):
        return value.timestamp().hex() if isinstance(value, datetime) else value

    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
