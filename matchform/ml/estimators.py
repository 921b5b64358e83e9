"""Helpers for fitting and applying any `pyspark.ml` classifier."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.columns import PROBABILITY_COLUMNS


def fit_estimator(
    estimator: Estimator, df: DataFrame, features: Sequence[str]
) -> Transformer:
    """Fit a copy of a pipeline or classifier, assembling `features` if a classifier needs them."""
    stages = [estimator.copy()]
    if (
        estimator.hasParam("featuresCol")
        and estimator.getFeaturesCol() not in df.columns
    ):
        assembler = VectorAssembler(
            inputCols=list(features), outputCol=estimator.getFeaturesCol()
        )
        stages.insert(0, assembler)
    return Pipeline(stages=stages).fit(df)


def predict_with(model: Transformer, df: DataFrame) -> DataFrame:
    """Add `prediction`, plus `p_h`, `p_d` and `p_a` if the model outputs a `probability` column."""
    predictions_df = model.transform(df)
    columns = {"prediction": F.col("prediction").cast("int")}
    if "probability" in predictions_df.columns:
        probabilities = vector_to_array("probability")
        for code, name in enumerate(PROBABILITY_COLUMNS):
            columns[name] = F.coalesce(F.get(probabilities, code), F.lit(0.0))
    return predictions_df.withColumns(columns)


def count_categories(df: DataFrame, columns: Sequence[str]) -> int:
    """Return the sum of the columns' distinct counts, counting null as a value."""
    return sum(df.select(name).distinct().count() for name in columns)
