"""Tests that models are compressed before being broadcast to executors."""

import pickle

import numpy as np
from pyspark import SparkContext

from matchform.llm.batches import map_texts


def test_sparse_model_is_compressed_for_broadcast(spark, monkeypatch):
    weights = np.zeros(2**20)
    original_broadcast = SparkContext.broadcast
    sizes = []
    weights[3] = 0.5

    def broadcast_spy(context, value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(context, value)

    def score_by_length(texts):
        return [weights[list(map(len, texts.to_pylist()))]]

    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    scored = map_texts(
        spark.sql("SELECT 'abc' AS text"), score_by_length, "score double"
    )
    assert scored.collect() == [("abc", 0.5)]
    assert max(sizes) < weights.nbytes / 100
