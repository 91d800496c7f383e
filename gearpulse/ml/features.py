"""Feature preparation using built-in MLlib stages, so that saved models load in plain Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.readings import CHANNELS, HEALTHY, encode_label
from gearpulse.schemas import SAMPLES_SCHEMA
from gearpulse.workspace import create_small_df


def with_label(samples: DataFrame) -> DataFrame:
    """Add ``label``: 0 for healthy and 1 for damaged, regardless of class frequency."""
    return samples.withColumn("label", encode_label())


def build_feature_stages(columns: Sequence[str] = CHANNELS, scale: bool = True) -> list:
    """Build the stages that assemble ``columns`` into a ``features`` vector.

    If ``scale`` is set, features are scaled to unit standard deviation but not centred.
    """
    if not scale:
        return [VectorAssembler(inputCols=list(columns), outputCol="features")]
    return [
        VectorAssembler(inputCols=list(columns), outputCol="unscaled_features"),
        StandardScaler(
            inputCol="unscaled_features", outputCol="features", withMean=False
        ),
    ]


def apply_stages(rows: DataFrame, stages: Sequence[Transformer]) -> DataFrame:
    """Apply the fitted ``stages`` to ``rows``, with the same result as a ``PipelineModel``.

    Every MLlib stage deserializes and reserializes a vector per row. If the leading stages match
    :func:`build_feature_stages`, the input columns are scaled directly and assembled once instead.
    """
    if not _starts_with_assembler_and_scaler(rows, stages):
        return PipelineModel(list(stages)).transform(rows)
    assembler, scaler, *remaining = stages
    scaled = [
        _require_not_missing(name) * (1 / std if std else 0.0)
        for name, std in zip(assembler.getInputCols(), scaler.std.toArray().tolist())
    ]
    # Spark prunes the unscaled vector unless it is used downstream.
    unscaled = assembler.transform(rows)
    features = array_to_vector(F.array(scaled))
    return PipelineModel(remaining).transform(
        unscaled.withColumn(scaler.getOutputCol(), features)
    )


def _starts_with_assembler_and_scaler(
    rows: DataFrame, stages: Sequence[Transformer]
) -> bool:
    if [type(stage) for stage in stages[:2]] != [VectorAssembler, StandardScalerModel]:
        return False
    assembler, scaler, *_ = stages
    double_cols = {name for name, dtype in rows.dtypes if dtype == "double"}
    return (
        double_cols.issuperset(assembler.getInputCols())
        and assembler.getHandleInvalid() == "error"
        and scaler.getInputCol() == assembler.getOutputCol()
        and scaler.getWithStd()
        and not scaler.getWithMean()
    )


def _require_not_missing(name: str) -> Column:
    """Return the named column, failing the job on null or NaN as ``VectorAssembler`` does."""
    value = F.nanvl(F.col(name), F.lit(None).cast("double"))
    return F.coalesce(value, F.raise_error(f"The feature {name} is null or NaN."))


def fit_featurizer(samples: DataFrame) -> PipelineModel:
    """Fit a pipeline that assembles and scales channels and indexes classes, most frequent first.

    The model also accepts readings without a ``reading_type``; those get no ``label``. A channel
    whose standard deviation is 0 or undefined is scaled to 0.
    """
    if samples.isEmpty():
        # MLlib cannot fit on empty input. One placeholder row keeps standard deviations undefined.
        samples = create_small_df(
            samples.sparkSession, [(0, *[0.0] * len(CHANNELS), HEALTHY)], SAMPLES_SCHEMA
        )
    indexer = StringIndexer(inputCol="reading_type", outputCol="label")
    return Pipeline(stages=[*build_feature_stages(), indexer]).fit(samples)


def expand_scaled_channels(
    featurized: DataFrame, leading_cols: Sequence[str], *trailing_cols: str
) -> DataFrame:
    """Expand ``features`` into ``scaled_<channel>`` columns between the leading and trailing ones."""
    scaled = [
        F.get("features", i).alias(f"scaled_{name}") for i, name in enumerate(CHANNELS)
    ]
    array_df = featurized.withColumn("features", vector_to_array("features"))
    return array_df.select(*leading_cols, *scaled, *trailing_cols)
