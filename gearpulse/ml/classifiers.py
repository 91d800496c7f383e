"""Train, save and apply damage classifiers. Models take raw readings as input."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextvars import ContextVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED
from gearpulse.functions.readings import (
    CHANNELS,
    DAMAGED,
    HEALTHY,
    has_all_channels,
    predicted_label,
)
from gearpulse.ml.features import apply_stages, build_feature_stages
from gearpulse.sources.outputs import OutputStore
from gearpulse.workspace import (
    MAX_CONCURRENT_JOBS,
    Item,
    Result,
    cached,
    run_concurrently,
    storage_bytes,
)

# Estimators make dozens of passes, so scheduling overhead outweighs the benefit of small tasks.
# At ``SMALL_TASKS`` partitions, each grows to ``MAX_ROWS_PER_TASK`` before more are added.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
SMALL_TASKS = 32

BOOSTING_ROUNDS = 5

# Bytes a tree estimator caches per row, rounded up: bins, plus sample counts or residuals.
FIT_BYTES_PER_ROW = 256

# Fraction of executor storage memory available to this thread's fits; the rest holds their input.
_storage_fraction = ContextVar("storage_share", default=0.5)

# Tells MLlib that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": [HEALTHY, DAMAGED]}}


class NoTrainingRows(ValueError):
    """Raised when the training data is empty."""


def random_forest(
    max_depth: int = 5, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Return a random forest classifier with 20 trees."""
    return RandomForestClassifier(numTrees=20, maxDepth=max_depth, seed=seed)


def boosted_trees(
    max_depth: int = 5, seed: int = DEFAULT_SEED, rounds: int = BOOSTING_ROUNDS
) -> GBTClassifier:
    """Return a gradient-boosted tree classifier with one tree per boosting round."""
    return GBTClassifier(maxIter=rounds, maxDepth=max_depth, seed=seed)


def repartition_for_training(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition materialized, labelled rows into partitions sized for training.

    MLlib samples by partition and row position. Rows are partitioned and sorted by ``keys``, and
    the partition count depends only on the row count, so a seeded model is reproducible across
    input layouts, clusters and executor failures.
    """
    n_rows = rows.count()
    if not n_rows:
        raise NoTrainingRows("There are no rows to train on.")
    min_partitions = min(SMALL_TASKS, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    n_partitions = max(min_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))
    partitioned = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    return partitioned.withMetadata("label", _BINARY_LABEL_METADATA)


def run_fits(
    spark: SparkSession,
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    n_rows: int,
) -> list[Result]:
    """Run one fit per item, each on about ``n_rows`` rows, and return the results in order.

    Concurrent fits use the cores left idle at the end of each pass, but each caches its own copy
    of the data. Concurrency is therefore limited by executor storage memory, and the remaining
    fits are queued. Nested fits share their parent's memory budget.
    """
    items = list(items)
    fraction = _storage_fraction.get()
    capacity = int(
        fraction * storage_bytes(spark) / (FIT_BYTES_PER_ROW * max(n_rows, 1))
    )
    concurrency = max(1, min(capacity, len(items), MAX_CONCURRENT_JOBS))

    def fit_with_memory_budget(item: Item) -> Result:
        _storage_fraction.set(fraction / concurrency)
        return fit(item)

    return run_concurrently(spark, fit_with_memory_budget, items, concurrency)


def fit_stages(
    rows: DataFrame, stages: Sequence[Estimator | Transformer]
) -> list[Transformer]:
    """Fit ``stages`` in order, using copies so that concurrent fits are safe."""
    fitted = Pipeline(stages=[stage.copy() for stage in stages]).fit(rows).stages
    for stage in fitted:
        if getattr(stage, "hasSummary", False):
            # The summary references the session, which would be shipped with every scoring task and
            # cannot be serialized once anything in the application has used an Observation.
            stage._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return fitted


def train_model(
    rows: DataFrame,
    keys: Sequence[str],
    learner: Estimator,
    columns: Sequence[str] = CHANNELS,
    scale: bool = True,
    also_needs: Sequence[str] = (),
) -> PipelineModel:
    """Train a model on all ``rows``, using the feature ``columns`` and ``label``.

    ``also_needs`` lists additional columns that the estimator reads, such as weights.
    """
    assembler, *scalers = build_feature_stages(columns, scale)
    assembled = assembler.transform(repartition_for_training(rows, keys))
    with cached(
        assembled.select(assembler.getOutputCol(), "label", *also_needs)
    ) as vectors:
        return PipelineModel([assembler, *fit_stages(vectors, [*scalers, learner])])


def save_model(model: PipelineModel, outputs: OutputStore, name: str = "model") -> str:
    """Save a model to the job's output store, overwriting any existing one, and return its path."""
    model.write().overwrite().save(outputs.path(name))
    return outputs.path(name)


def with_probability(
    rows: DataFrame, model: PipelineModel, output_col: str = "p_damaged"
) -> DataFrame:
    """Add the predicted probability of label 1. All features must be finite."""
    # MLlib's probabilities are dense vectors, so their values can be read without conversion.
    probability = F.unwrap_udt("probability")["values"][1]
    return apply_stages(rows, model.stages).select(
        *rows.columns, probability.alias(output_col)
    )


def score_readings(readings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``is_scored``, ``p_damaged`` and ``prediction`` to batch or streaming readings.

    MLlib fails on non-finite channel values. Affected readings are zero-filled for the model and
    their scores are set to null, which keeps scoring to a single pass.
    """
    is_scored = F.col("is_scored")
    original = F.struct(*readings.columns).alias("reading")
    flagged = readings.select(original, *CHANNELS).withColumn(
        "is_scored", has_all_channels()
    )
    zero_filled = {
        name: F.when(is_scored, F.col(name)).otherwise(0.0) for name in CHANNELS
    }
    return (
        with_probability(flagged.withColumns(zero_filled), model)
        .select(
            "reading.*",
            is_scored,
            F.when(is_scored, F.col("p_damaged")).alias("p_damaged"),
        )
        .withColumn("prediction", predicted_label(F.col("p_damaged")))
    )
