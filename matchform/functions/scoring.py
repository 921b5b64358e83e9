"""Column expressions for losses, ratios, binning and report formatting."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.columns import PROBABILITY_COLUMNS
from matchform.functions.outcomes import select_by_class

_EPSILON = 2.0**-52
# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_BIN_EDGE_EPSILON = 1e-9


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def has_probabilities(probability_cols: Sequence[str] = PROBABILITY_COLUMNS) -> Column:
    """Return true if no class probability is null or NaN."""
    return all_of(F.col(name).isNotNull() & ~F.isnan(name) for name in probability_cols)


def log_loss(
    label: Column, probability_cols: Sequence[str] = PROBABILITY_COLUMNS
) -> Column:
    """Return the negative log probability of the true class; null if any probability is missing.

    The probability is clipped first. Spark's `ln(0)` is null, so without clipping a mean would
    silently exclude the worst predictions.
    """
    true_class_prob = select_by_class(label, [F.col(name) for name in probability_cols])
    return F.when(
        has_probabilities(probability_cols),
        -F.log(clip(true_class_prob, _EPSILON, 1 - _EPSILON)),
    )


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the equal-width bin index over low..high; out-of-range values go to the outer bins."""
    if low == high:
        return F.lit(0)
    position = n_bins * (value - low) / (high - low) + _BIN_EDGE_EPSILON
    return clip(position, 0, n_bins - 1).cast("int")


def format_mean_std(mean: Column, std: Column, places: int = 3) -> Column:
    """Format as `0.520 ± 0.010`, using half-even rounding, independent of locale."""
    mean_text, std_text = (
        F.bround(value, places).cast(f"decimal(38, {places})").cast("string")
        for value in (mean, std)
    )
    return F.concat(mean_text, F.lit(" ± "), std_text)
