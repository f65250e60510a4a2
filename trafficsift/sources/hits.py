"""Flatten a site's nested hit table into the schema used by all operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from trafficsift.functions.flags import coerce_flag
from trafficsift.functions.names import quoted

HIT_COLUMNS = {
    "hit_id": "bigint",
    "ts": "timestamp",
    "event_type": "string",
    "visitor_id": "string",
    "user_agent": "string",
    "page_url": "string",
    "referrer": "string",
    "cart_add": "boolean",
    "client_ip": "string",
    "received_at": "timestamp",
}
HIT_SCHEMA = ", ".join(["dataset string", *map(" ".join, HIT_COLUMNS.items())])


class MissingFieldError(ValueError):
    """Raised when a configured field is missing from a table's schema."""


@dataclass(frozen=True)
class HitFields:
    """Mapping from flat column names to field paths in a raw hit table.

    ``{ns}`` is a placeholder for the namespace. Set a path to ``None`` if the sites do not track
    that field; its column is then null.
    """

    namespace: str = "ns"
    hit_id: str | None = "hit_id"
    ts: str | None = "ts"
    event_type: str | None = "eventtype"
    visitor_id: str | None = "{ns}.id"
    user_agent: str | None = "{ns}.device.useragent"
    page_url: str | None = "{ns}.pagedetails.full_url"
    referrer: str | None = "{ns}.pagedetails.dom_referrer"
    cart_add: str | None = "{ns}.events.events_cartadd"
    client_ip: str | None = "client_ip"
    received_at: str | None = "received_at"

    def path(self, column: str) -> str | None:
        """Return the full source field path for a column in :data:`HIT_COLUMNS`."""
        template = getattr(self, column)
        return template.format(ns=self.namespace) if template else None


def field_type(schema: StructType, path: str) -> DataType:
    """Return the data type at a dotted field path. Names are case-insensitive, as in Spark."""
    current_type: DataType = schema
    for name in path.split("."):
        children = current_type.fields if isinstance(current_type, StructType) else []
        types = {child.name.lower(): child.dataType for child in children}
        if name.lower() not in types:
            raise MissingFieldError(
                f"Field {path} is missing: no {name} among {sorted(types)}"
            )
        current_type = types[name.lower()]
    return current_type


def flatten_hits(
    raw_df: DataFrame, dataset: str, fields: HitFields = HitFields()
) -> DataFrame:
    """Project a raw hit table or stream to ``dataset`` and :data:`HIT_COLUMNS`, keeping all rows."""

    def build_expr(name: str, target_type: str) -> str:
        path = fields.path(name)
        if path is None:
            return f"CAST(NULL AS {target_type})"
        source_type = field_type(raw_df.schema, path).simpleString()
        field = ".".join(map(quoted, path.split(".")))
        return (
            field
            if source_type == target_type or name == "cart_add"
            else f"CAST({field} AS {target_type})"
        )

    exprs = [
        f"{build_expr(name, target_type)} AS {name}"
        for name, target_type in HIT_COLUMNS.items()
    ]
    flat_df = raw_df.selectExpr(*exprs).select(F.lit(dataset).alias("dataset"), "*")
    flag_type = flat_df.schema["cart_add"].dataType
    return flat_df.withColumn("cart_add", coerce_flag(F.col("cart_add"), flag_type))
