"""`pyspark.ml` wrappers for the classifiers, for use in a `Pipeline` or hyperparameter tuning."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.columns import FEATURES, MATCH_ID_KEY, PROBABILITY_COLUMNS
from matchform.ml.base import Classifier, OutcomeModel


class OutcomeClassificationModel(Model):
    """Adds evaluator-compatible `prediction` and `probability` columns, null if a feature is null."""

    def __init__(self, model: OutcomeModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions_df = self.model.predict(dataset)
        columns = {"prediction": F.col("prediction").cast("double")}
        if set(PROBABILITY_COLUMNS) <= set(predictions_df.columns):
            has_prediction = F.col("prediction").isNotNull()
            columns["probability"] = F.when(
                has_prediction, array_to_vector(F.array(*PROBABILITY_COLUMNS))
            )
        return predictions_df.withColumns(columns)


class OutcomeClassifier(Estimator):
    """Trains any `Classifier` on a feature matrix. Scaling and encoding are part of the fit."""

    classifier = Param(Params._dummy(), "classifier", "the classifier and its settings")
    featureCols = Param(Params._dummy(), "featureCols", "the numeric input columns")
    keyCols = Param(Params._dummy(), "keyCols", "the columns that identify a row")

    def __init__(
        self,
        classifier: Classifier,
        featureCols: Sequence[str] = FEATURES,
        keyCols: Sequence[str] = MATCH_ID_KEY,
    ):
        super().__init__()
        self._set(classifier=classifier, featureCols=featureCols, keyCols=keyCols)

    def _fit(self, dataset: DataFrame) -> OutcomeClassificationModel:
        classifier, features, key = map(
            self.getOrDefault, ("classifier", "featureCols", "keyCols")
        )
        return OutcomeClassificationModel(classifier.fit(dataset, features, key))
