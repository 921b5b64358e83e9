"""Tests for fitting user-supplied estimators on cross-validation folds."""

import threading

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer

from matchform import settings
from matchform.ml.validation import Folds
from tests.made_up import POINT_FEATURES, make_labelled_points


def test_large_fits_run_sequentially_on_cached_rows(spark, store_points, configure):
    configure(settings.BLOCK_ROWS, 50)
    points = make_labelled_points(300)
    thread_ids = set()
    plans = []

    class SpyEstimator(Estimator):
        def _fit(self, dataset):
            assert dataset.count() == 200
            thread_ids.add(threading.get_ident())
            plans.append(dataset._jdf.queryExecution().optimizedPlan().toString())
            return SQLTransformer(
                statement="SELECT *, label AS prediction FROM __THIS__"
            )

    folds = Folds(
        store_points(points.assign(fold=points.match_id % 3)),
        3,
        features=POINT_FEATURES,
    )
    assert folds.predict({"watched": SpyEstimator()}).count() == 300
    assert (
        len(thread_ids) == 1
        and ["InMemoryRelation" in plan for plan in plans] == [True] * 3
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()
