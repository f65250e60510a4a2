"""Train a behavioural bot classifier using labels from the registry.

This is positive-unlabeled learning: label 1 is a known bot, and label 0 is any other session,
including disguised bots. Unlabeled sessions with a high predicted bot probability are candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.operators.anomaly import IS_ANOMALY
from trafficsift.operators.features import FEATURES, LABEL, build_feature_matrix
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING
from trafficsift.sources.scratch import materialize, get_checkpoint_folder
from trafficsift.sources.versions import VersionedFolder

PROBABILITY = "xgb_bot_proba"
IS_FLAGGED = "flagged_behavioral_bot"
CUTOFF = 0.7
TEST_SHARE = 0.2
SEED = 42

# Boosting makes hundreds of passes. Tasks must be large enough to amortize scheduling overhead,
# and small enough to fit in memory.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000
_PREFERRED_TASKS = 64

# Number of bins used to discretize each feature. Matches MLlib's default.
_BINS = 32
# Above this row count, rows with identical labels and bins are merged before boosting.
_MAX_UNMERGED_ROWS = 50_000
# Buckets per power of two in the log-scale histogram used to compute bin edges.
_STEPS_PER_OCTAVE = 128


class SingleClassError(ValueError):
    """Raised when the training data lacks either known bots or unlabeled sessions."""


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    ``max_rows`` is an approximate limit on training rows, split evenly between the classes. Rows
    are sampled by a hash of the session ID and reweighted to compensate. By default all are used.
    """

    n_trees: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    seed: int = SEED
    max_rows: int | None = None


@dataclass(frozen=True)
class BotModel:
    """A trained gradient-boosted tree model and its ordered input features."""

    stages: PipelineModel

    @classmethod
    def load(cls, path: str) -> BotModel:
        """Load the latest model version written to ``path`` by :meth:`save`."""
        return cls(
            PipelineModel.load(
                VersionedFolder(SparkSession.active(), path).latest_path()
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        with VersionedFolder(spark, path).commit() as version:
            self.stages.save(version.path)

    @property
    def features(self) -> list[str]:
        """The feature column names, in feature vector order."""
        return self.stages.stages[0].getInputCols()

    def importances(self) -> dict[str, float]:
        """Return normalized, gain-based feature importances in descending order."""
        importances = self.stages.stages[-1].featureImportances.toArray().tolist()
        return dict(
            sorted(
                zip(self.features, importances), key=lambda item: (-item[1], item[0])
            )
        )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add :data:`PROBABILITY`, each session's predicted probability of the known-bot class."""
        inputs = sessions.select(F.struct("*").alias("session"), *self.features)
        scored = self.stages.transform(build_feature_matrix(inputs, self.features))
        return scored.select(
            "session.*", vector_to_array("probability")[1].alias(PROBABILITY)
        )


def stratified_split(
    sessions: DataFrame,
    label: str = LABEL,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_fraction`` of each class, and ``class_weight``.

    Each class is ordered by a hash of the session ID, so the split is independent of partitioning.
    Only the first training session of each class is collected, as the split boundary. Positives
    are weighted to balance the training set.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, but is {test_fraction}"
        )
    numerator, denominator = (
        Fraction(test_fraction).limit_denominator().as_integer_ratio()
    )
    session_hash = F.xxhash64(F.lit(seed), "session_id")
    split_keys = sessions.select(label, session_hash.alias("draw"), "session_id")
    ranked = LARGE_GROUP_ORDERING.ranks(
        split_keys, [label], ["draw", "session_id"]
    ).withColumn("n_test", F.expr(f"group_size * {numerator} div {denominator}"))
    boundaries = ranked.where(F.col("row_rank") == F.col("n_test") + 1).head(3)
    if not {boundary[label] for boundary in boundaries} <= {0, 1}:
        raise ValueError(f"{label} must be 0 or 1")

    is_test = F.lit(False)
    for boundary in boundaries:
        is_before_boundary = (session_hash < boundary.draw) | (
            (session_hash == boundary.draw)
            & (F.col("session_id") < boundary.session_id)
        )
        is_test |= (F.col(label) == boundary[label]) & is_before_boundary
    train_counts = {
        boundary[label]: boundary.group_size - boundary.n_test
        for boundary in boundaries
    }
    positive_weight = train_counts.get(0, 0) / train_counts.get(1, 1)
    weight = F.when(F.col(label) == 1, positive_weight).otherwise(1.0)
    return sessions.withColumns({"is_test": is_test, "class_weight": weight})


def train(
    split_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    boosting: Boosting = Boosting(),
) -> BotModel:
    """Fit gradient-boosted trees to the weighted training rows from :func:`stratified_split`.

    Each level of each tree requires a pass over the data. For large tables, rows with identical
    labels and feature bins are therefore merged into one example with their summed weight.
    Every row still contributes, and each split has the same gain as on the unmerged rows.
    """
    train_df = split_df.where(~F.col("is_test")).select(
        "session_id", label, "class_weight", *features
    )
    class_sizes = dict(train_df.groupBy(label).count().collect())
    if len(class_sizes) < 2:
        raise SingleClassError(
            f"Training needs both known bots and other sessions, but {label} counts {class_sizes}"
        )
    n_rows = sum(class_sizes.values())
    if boosting.max_rows and n_rows > boosting.max_rows:
        train_df = _downsample(train_df, label, class_sizes, boosting)
        n_rows = boosting.max_rows
    # MLlib truncates its long lineage only if the SparkContext has a checkpoint directory.
    get_checkpoint_folder(split_df.sparkSession)
    matrix = build_feature_matrix(train_df, features)
    if n_rows <= _MAX_UNMERGED_ROWS:
        examples = _repartition_deterministically(matrix, n_rows, ["session_id"])
        return BotModel(
            PipelineModel(_fit_gbt_stages(examples, features, label, boosting, _BINS))
        )

    bucketizer = _fit_bucketizer(matrix, features)
    bin_columns = bucketizer.getOutputCols()
    # The cast drops the metadata that would make MLlib treat the bins as unordered categories.
    bin_indices = (F.col(name).cast("int").alias(name) for name in bin_columns)
    binned = bucketizer.transform(matrix).select(label, "class_weight", *bin_indices)
    merged = materialize(binned.groupBy(binned.columns).count())
    n_merged = merged.count()
    examples = _repartition_deterministically(merged, n_merged, binned.columns)
    examples = examples.withColumn(
        "class_weight", F.col("class_weight") * F.col("count")
    )
    # MLlib samples only maxBins squared examples to find splits; raise it so no bin is missed.
    max_bins = max(math.isqrt(n_merged) + 1, _BINS)
    return BotModel(
        PipelineModel(
            [
                bucketizer,
                *_fit_gbt_stages(examples, bin_columns, label, boosting, max_bins),
            ]
        )
    )


def is_candidate(cutoff: float = CUTOFF) -> Column:
    """Return whether a session is unlabeled and its bot probability exceeds ``cutoff``."""
    return (F.col(LABEL) == 0) & (F.col(PROBABILITY) > cutoff)


def rank_bot_candidates(scored: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Return all candidates with a ``row_rank`` by descending bot probability."""
    candidates = scored.where(is_candidate(cutoff)).withColumn(
        "doubt", -F.col(PROBABILITY)
    )
    ranked = LARGE_GROUP_ORDERING.ranks(candidates, [LABEL], ["doubt", "session_id"])
    return ranked.drop("doubt", "group_size")


def flag_for_review(scored: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Add :data:`IS_FLAGGED`, true for unlabeled sessions that are outliers or candidates."""
    is_unlabeled_outlier = (F.col(LABEL) == 0) & (F.col(IS_ANOMALY) == 1)
    return scored.withColumn(IS_FLAGGED, is_unlabeled_outlier | is_candidate(cutoff))


def build_review_queue(flagged: DataFrame) -> DataFrame:
    """Return the flagged sessions, sorted by descending bot probability."""
    return flagged.where(IS_FLAGGED).orderBy(F.desc(PROBABILITY), "session_id")


def _repartition_deterministically(
    df: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort based only on the data, so that training is reproducible."""
    rows_per_task = min(max(n_rows / _PREFERRED_TASKS, _MIN_TASK_ROWS), _MAX_TASK_ROWS)
    return df.repartition(
        math.ceil(n_rows / rows_per_task), *keys
    ).sortWithinPartitions(*keys)


def _fit_gbt_stages(
    examples: DataFrame,
    input_columns: Sequence[str],
    label: str,
    boosting: Boosting,
    max_bins: int,
) -> list[Transformer]:
    assembler = VectorAssembler(inputCols=list(input_columns), outputCol="features")
    gbt_model = GBTClassifier(
        labelCol=label,
        weightCol="class_weight",
        maxIter=boosting.n_trees,
        maxDepth=boosting.depth,
        maxBins=max_bins,
        stepSize=boosting.learning_rate,
        seed=boosting.seed,
    ).fit(
        assembler.transform(examples)
        .select("features", label, "class_weight")
        .checkpoint()
    )
    return [assembler, gbt_model]


def _fit_bucketizer(df: DataFrame, features: Sequence[str]) -> Bucketizer:
    """Fit bins of approximately equal weight for each feature, using a histogram of all rows."""
    values = df.select(
        "class_weight", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    log_bucket = F.floor(F.log2(F.abs("value")) * _STEPS_PER_OCTAVE)
    # Use integer weights so the sum does not depend on aggregation order.
    weight = F.sum(F.ceil(F.col("class_weight") * 1024)).alias("weight")
    histogram = values.groupBy("feature", F.signum("value"), log_bucket).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), weight
    )
    histogram = sorted(histogram.collect(), key=lambda bucket: bucket.low)

    def compute_bin_edges(feature_index: int) -> list[float]:
        buckets = [bucket for bucket in histogram if bucket.feature == feature_index]
        split_indices = range(len(buckets) - 1)
        if len(buckets) > _BINS:
            cum_weights = np.cumsum([bucket.weight for bucket in buckets], dtype=float)
            split_indices = {
                np.abs(cum_weights[:-1] - cum_weights[-1] * n / _BINS).argmin()
                for n in range(1, _BINS)
            }
        inner_edges = filter(
            math.isfinite,
            {(buckets[i].high + buckets[i + 1].low) / 2 for i in split_indices},
        )
        return [-math.inf, *(sorted(inner_edges) or [0.0]), math.inf]

    return Bucketizer(
        splitsArray=[compute_bin_edges(index) for index in range(len(features))],
        inputCols=list(features),
        outputCols=[f"_bin_{index}" for index in range(len(features))],
    )


def _downsample(
    train_df: DataFrame, label: str, class_sizes: dict[int, int], boosting: Boosting
) -> DataFrame:
    class_rates = [
        min(boosting.max_rows / 2 / class_sizes[value], 1.0) for value in (0, 1)
    ]
    sample_rate = F.lit(class_rates)[F.col(label)]
    uniform_hash = (
        F.pmod(F.xxhash64("session_id", F.lit(boosting.seed)), F.lit(2**48)) / 2**48
    )
    return train_df.where(uniform_hash < sample_rate).withColumn(
        "class_weight", F.col("class_weight") / sample_rate
    )
