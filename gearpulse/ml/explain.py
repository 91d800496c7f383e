"""Feature importances of trained tree ensembles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gearpulse.workspace import create_small_df


def ranked_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return (feature, impurity importance) pairs, rounded to ten decimals, highest first."""
    columns = model.stages[0].getInputCols()
    weights = model.stages[-1].featureImportances
    rounded = [
        (name, round(float(weight), 10))
        for name, weight in zip(columns, weights.toArray())
    ]
    return sorted(rounded, key=lambda pair: (-pair[1], pair[0]))


def importance_table(
    spark: SparkSession, models: dict[str, PipelineModel]
) -> DataFrame:
    """Return one row per model and feature, with the feature's importance weight and rank."""
    records = [
        (model_name, feature, weight, rank)
        for model_name, model in models.items()
        for rank, (feature, weight) in enumerate(ranked_importances(model), start=1)
    ]
    schema = "model_name string, feature string, weight double, weight_rank int"
    return create_small_df(spark, records, schema)
