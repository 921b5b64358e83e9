"""Tests that large blocks are cached as small records."""

import numpy as np
from numpy.testing import assert_array_equal

from matchform.ml.blocks import Blocks


def test_block_round_trips_through_small_cached_records(spark):
    values = np.arange(600_000.0).reshape(-1, 3)
    block = {
        "rows": values,
        "columns": values.T,
        "gappy": values[:90:2],
        "none": values[:0],
    }
    with Blocks.of(spark, block) as blocks:
        blocks.update(
            lambda current: {name: array + 1 for name, array in current.items()}
        )
        for name, array in blocks.sum(lambda updated: updated).items():
            assert_array_equal(array, block[name] + 1)
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        assert (
            max(map(len, cached_rdds[max(cached_rdds)].collect())) < values.nbytes / 4
        )
