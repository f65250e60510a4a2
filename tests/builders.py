"""Builders for small test tables. All user agents, visitors and addresses are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trafficsift.sources.hits import HIT_SCHEMA

START = datetime(2024, 1, 29, tzinfo=timezone.utc)
DAY = 86_400
BROWSER_USER_AGENT = (
    "Mozilla/5.0 (X11; Linux x86_64; rv:128.0) Gecko/20100101 Firefox/128.0"
)

REGISTRY_SCHEMA = (
    "entry_id bigint, ns struct<bot: struct<user_agent: string, bot_flag: int, category: string>>, "
    "registered_at timestamp"
)
RULES_SCHEMA = "detector string, priority int, regex_pattern string, category string"
LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string, uploaded_at timestamp"
RANGES_SCHEMA = "ip_from bigint, ip_to bigint, asn bigint, is_datacenter boolean"
REVIEWS_SCHEMA = (
    "review_id bigint, visitor_id string, verdict string, reviewed_at timestamp"
)

_CART_FLAGS = {
    "shop": ("boolean", {True: True, False: False}),
    "outlet": ("int", {True: 1, False: 2}),
    "market": ("string", {True: "true", False: "TRUE"}),
}
_hit_ids = count(1)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def hit(visitor: str | None = "v", seconds: float | None = 0, **columns) -> dict:
    """Build a flat hit record ``seconds`` after :data:`START`, with no ingestion delay."""
    return {
        "dataset": "shop",
        "hit_id": next(_hit_ids),
        "ts": at(seconds),
        "event_type": "pageview",
        "visitor_id": visitor,
        "user_agent": BROWSER_USER_AGENT,
        "page_url": "https://shop.example/",
        "referrer": None,
        "cart_add": False,
        "client_ip": None,
        "received_at": at(seconds or 0),
    } | columns


def make_arrow_table(records: Iterable[Sequence | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, records: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def make_hits_df(spark: SparkSession, hits: Iterable[dict]) -> DataFrame:
    return make_df(spark, hits, HIT_SCHEMA)


def make_agents_df(spark: SparkSession, user_agents: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark, [(user_agent,) for user_agent in user_agents], "user_agent string"
    )


def make_ua_keys_df(spark: SparkSession, *keys: str) -> DataFrame:
    return make_df(spark, [(key,) for key in keys], "ua_key string")


def make_registry_entry(
    entry_id: int, user_agent: str | None, category: str | None = None, seconds=0
) -> tuple:
    bot = {"user_agent": user_agent, "bot_flag": 1, "category": category}
    return entry_id, {"bot": bot}, at(seconds)


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build :data:`LINES_SCHEMA` rows, with upload timestamps following the order of ``files``."""
    line_ids = count(1)
    return [
        (next(line_ids), file_name, line_no, text, at(file_index))
        for file_index, (file_name, lines) in enumerate(files.items())
        for line_no, text in enumerate(lines, 1)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    records = df.select(*(columns or "*")).toArrow().to_pylist()
    tuples = [tuple(record.values()) for record in records]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def write_site(
    warehouse_dir: Path, dataset: str, hits: Iterable[dict], part: str = "first"
) -> None:
    """Append a Parquet file of nested hits to a site's table. All-null structs become null."""
    flag_type, flag_values = _CART_FLAGS[dataset]
    schema = (
        "hit_id bigint, ts timestamp, eventtype string, ns struct<id: string, "
        "device: struct<useragent: string>, pagedetails: struct<full_url: string, "
        f"dom_referrer: string>, events: struct<events_cartadd: {flag_type}>>, "
        "client_ip string, received_at timestamp"
    )

    def struct_or_null(**fields):
        return fields if any(value is not None for value in fields.values()) else None

    def to_nested_row(row: dict) -> dict:
        namespace = struct_or_null(
            id=row["visitor_id"],
            device=struct_or_null(useragent=row["user_agent"]),
            pagedetails=struct_or_null(
                full_url=row["page_url"], dom_referrer=row["referrer"]
            ),
            events=struct_or_null(events_cartadd=flag_values.get(row["cart_add"])),
        )
        return row | {"eventtype": row["event_type"], "ns": namespace}

    table_dir = warehouse_dir / f"{dataset}_hits.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(map(to_nested_row, hits), schema), table_dir / "_arriving"
    )
    (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")


def write_warehouse(
    warehouse_dir: Path, hits: Sequence[dict] = (), **tables: Sequence
) -> str:
    """Write all warehouse tables and return the directory. Omitted tables are written empty."""
    for dataset in _CART_FLAGS:
        write_site(
            warehouse_dir, dataset, [row for row in hits if row["dataset"] == dataset]
        )
    schemas = {
        "bot_registry": REGISTRY_SCHEMA,
        "bot_rules": RULES_SCHEMA,
        "agent_csv": LINES_SCHEMA,
        "delta_csv": LINES_SCHEMA,
        "pattern_csv": LINES_SCHEMA,
        "network_ranges": RANGES_SCHEMA,
        "visitor_reviews": REVIEWS_SCHEMA,
    }
    for name, schema in schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)
