"""Boolean flag coercion and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType


def coerce_flag(flag: Column, source_type: DataType) -> Column:
    """Coerce a flag to a non-null boolean that is true only for true, 1 or the exact string ``true``."""
    for type_cls, true_value in (
        (BooleanType, True),
        (NumericType, 1),
        (StringType, "true"),
    ):
        if isinstance(source_type, type_cls):
            return flag.eqNullSafe(true_value)
    raise ValueError(
        f"A flag must be boolean, numeric or text, not {source_type.simpleString()}"
    )


def percent(count_col: str, total_col: str) -> Column:
    """Return one count column as a percentage of another, or 0 when both are zero."""
    return 100 * F.col(count_col) / F.greatest(total_col, F.lit(1))
