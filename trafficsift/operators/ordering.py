"""Window operations over ordered groups: lag, running totals and ranks.

:data:`SMALL_GROUP_ORDERING` uses plain windows, which process each group in a single task, and
suits groups known to be small. :data:`LARGE_GROUP_ORDERING` returns the same results for groups
of any size. Group keys must not be null, and the sort order is ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trafficsift.sources.scratch import materialize

ColumnNames = Sequence[str]

_BLOCK_COLUMN = "_block"


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _null_safe_sum(column: str) -> Column:
    return F.sum(F.zeroifnull(column))


class Ordering:
    """Window operations that use one window partition per group."""

    def previous(
        self, df: DataFrame, group_by: ColumnNames, order_by: ColumnNames, column: str
    ) -> DataFrame:
        """Add ``previous_<column>``: the preceding row's value, or null for a group's first row."""
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumn(f"previous_{column}", F.lag(column).over(window))

    def running_totals(
        self, df: DataFrame, group_by: ColumnNames, order_by: ColumnNames, *columns: str
    ) -> DataFrame:
        """Add ``<column>_so_far`` (inclusive sum) and ``<column>_total``, treating nulls as 0."""
        group_window = Window.partitionBy(*group_by)
        running_window = _so_far(group_window.orderBy(*order_by))
        return df.withColumns(
            {
                f"{name}_so_far": _null_safe_sum(name).over(running_window)
                for name in columns
            }
            | {
                f"{name}_total": _null_safe_sum(name).over(group_window)
                for name in columns
            }
        )

    def ranks(
        self, df: DataFrame, group_by: ColumnNames, order_by: ColumnNames
    ) -> DataFrame:
        """Add a one-based ``row_rank`` and ``group_size``."""
        counted = self.running_totals(
            df.withColumn("_one", F.lit(1)), group_by, order_by, "_one"
        )
        renames = {"_one_so_far": "row_rank", "_one_total": "group_size"}
        return counted.drop("_one").withColumnsRenamed(renames)


class BlockOrdering(Ordering):
    """Window operations over evenly sized, range-partitioned blocks of rows.

    Each block is windowed independently, then adjusted using aggregates of the preceding blocks.
    A group has one aggregate row per block, so no task holds more than one block.
    """

    def previous(
        self, df: DataFrame, group_by: ColumnNames, order_by: ColumnNames, column: str
    ) -> DataFrame:
        blocks = _partition_into_blocks(df, [*group_by, *order_by])
        if _is_single_block(blocks):
            return super().previous(
                blocks.drop(_BLOCK_COLUMN), group_by, order_by, column
            )
        keys = [*group_by, _BLOCK_COLUMN]
        block_ends = blocks.groupBy(*keys).agg(
            F.max_by(column, F.struct(*order_by)).alias("block_end")
        )
        previous_ends = super().previous(
            block_ends, group_by, [_BLOCK_COLUMN], "block_end"
        )
        block_window = Window.partitionBy(*keys).orderBy(*order_by)
        lag_value = F.when(
            F.row_number().over(block_window) > 1, F.lag(column).over(block_window)
        ).otherwise(F.col("previous_block_end"))
        return blocks.join(previous_ends, keys).select(
            *df.columns, lag_value.alias(f"previous_{column}")
        )

    def running_totals(
        self, df: DataFrame, group_by: ColumnNames, order_by: ColumnNames, *columns: str
    ) -> DataFrame:
        blocks = _partition_into_blocks(df, [*group_by, *order_by])
        if _is_single_block(blocks):
            return super().running_totals(
                blocks.drop(_BLOCK_COLUMN), group_by, order_by, *columns
            )
        keys = [*group_by, _BLOCK_COLUMN]
        block_sums = blocks.groupBy(*keys).agg(
            *(_null_safe_sum(name).alias(f"block_{name}") for name in columns)
        )
        prefix_sums = super().running_totals(
            block_sums, group_by, [_BLOCK_COLUMN], *block_sums.columns[len(keys) :]
        )
        block_window = _so_far(Window.partitionBy(*keys).orderBy(*order_by))
        running_sums, totals = [], []
        for name in columns:
            offset = F.col(f"block_{name}_so_far") - F.col(f"block_{name}")
            running_sums.append(
                (offset + _null_safe_sum(name).over(block_window)).alias(
                    f"{name}_so_far"
                )
            )
            totals.append(F.col(f"block_{name}_total").alias(f"{name}_total"))
        return blocks.join(prefix_sums, keys).select(
            *df.columns, *running_sums, *totals
        )


def _partition_into_blocks(df: DataFrame, order_by: ColumnNames) -> DataFrame:
    """Range-partition into numbered blocks, materialized as recomputing could shift boundaries."""
    # The input partition ID breaks ties, so many identical rows still spread across blocks.
    partitioned = df.withColumn(
        _BLOCK_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*order_by, _BLOCK_COLUMN)
    return materialize(partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id()))


def _is_single_block(blocks: DataFrame) -> bool:
    return len(blocks.inputFiles()) <= 1


SMALL_GROUP_ORDERING = Ordering()
LARGE_GROUP_ORDERING = BlockOrdering()


def top_k_rows(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with a ``row_rank``. Each task keeps only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        "row_rank", F.row_number().over(Window.orderBy(*order_by))
    )
