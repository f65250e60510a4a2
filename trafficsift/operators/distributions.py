"""Exact distributions of numeric columns, computed without collecting a column on one node.

Rows are aggregated to counts per distinct value, and blockwise running totals give the ranks.
Spark's built-in exact ``percentile`` would hold all distinct values in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.names import quoted
from trafficsift.operators.aggregates import aggregate_to_rows
from trafficsift.operators.features import FEATURES, build_feature_matrix
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING

QUARTILES = (0.25, 0.5, 0.75)

# Probabilities are converted to fractions to avoid rounding errors: 0.98 * 50 must be exactly 49.
_MAX_DENOMINATOR = 1_000_000


def melt(df: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot columns to ``feature`` (column name) and ``value`` (double), dropping nulls."""
    cast_exprs = (f"double({name}) AS {name}" for name in map(quoted, columns))
    numeric_df = df.selectExpr(*map(quoted, id_columns), *cast_exprs)
    unpivoted = numeric_df.unpivot(list(id_columns), list(columns), "feature", "value")
    return unpivoted.where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct value of each column, returning ``feature, value, n``."""
    return melt(df, columns).groupBy("feature", "value").agg(F.count("*").alias("n"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return ``feature, quantiles`` per non-empty column, interpolated at position p * (n - 1)."""
    cumulative = LARGE_GROUP_ORDERING.running_totals(
        value_counts(df, columns), ["feature"], ["value"], "n"
    )

    def quantile_expr(probability: float) -> Column:
        numerator, denominator = (
            Fraction(probability).limit_denominator(_MAX_DENOMINATOR).as_integer_ratio()
        )
        # Positions are zero-based and scaled by `denominator` to keep them integers.
        target_position = (F.col("n_total") - 1) * numerator
        last_position = (F.col("n_so_far") - 1) * denominator
        lower = F.min(
            F.when(last_position + denominator > target_position, F.col("value"))
        )
        upper = F.min(F.when(last_position >= target_position, F.col("value")))
        return lower + (upper - lower) * (
            F.max(target_position) % denominator / denominator
        )

    return cumulative.groupBy("feature").agg(
        F.array(*map(quantile_expr, probabilities)).alias("quantiles")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""

    def build_summary_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n_rows"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summary = aggregate_to_rows(df, [build_summary_stats(name) for name in columns])
    return summary.join(
        exact_quantiles(df, columns, QUARTILES), "feature", "left"
    ).select(
        F.col("feature").alias("column_name"),
        "n_rows",
        "mean_value",
        "std_value",
        "min_value",
        *(
            F.get("quantiles", index).alias(f"p{p * 100:.0f}")
            for index, p in enumerate(QUARTILES)
        ),
        "max_value",
    )


def robust_scale(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Centre each feature on its median and divide by its interquartile range (IQR).

    If the IQR is 0, the divisor is 1. MLlib's scaler would set such a feature to zero, losing
    the signal from rare flags.
    """
    matrix = build_feature_matrix(df, features)
    quartiles = exact_quantiles(matrix, features, QUARTILES).collect()
    return matrix.withColumns(
        {
            name: (F.col(name) - median) / (upper - lower or 1.0)
            for name, (lower, median, upper) in quartiles
        }
    )
