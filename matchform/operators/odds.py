"""Convert decimal odds to market-implied probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchform.columns import IMPLIED_PROB_COLUMNS, NUMERIC_ODDS_COLUMNS, ODDS_COLUMNS
from matchform.functions.parsing import decimal_number, finite_or_null
from matchform.functions.scoring import sum_columns
from matchform.operators.rows import filter_without_pushdown


def with_numeric_odds(
    df: DataFrame, odds_cols: Sequence[str] = ODDS_COLUMNS
) -> DataFrame:
    """Add `odds_h`, `odds_d` and `odds_a` as finite doubles from three string or numeric columns."""

    def to_double(name: str):
        is_string = isinstance(df.schema[name].dataType, StringType)
        return (
            decimal_number(F.col(name))
            if is_string
            else finite_or_null(F.col(name).cast("double"))
        )

    return df.withColumns(
        dict(zip(NUMERIC_ODDS_COLUMNS, map(to_double, odds_cols), strict=True))
    )


def with_implied_probabilities(
    df: DataFrame, odds_cols: Sequence[str] = ODDS_COLUMNS
) -> DataFrame:
    """Add the numeric odds, `imp_h`, `imp_d`, `imp_a` and `overround`.

    The overround is the sum of the three reciprocal odds, and dividing by it removes the
    bookmaker's margin. The probabilities and overround are null if any odds are missing or zero,
    or if the sum is zero or not finite.
    """
    raw_probs = [F.try_divide(F.lit(1.0), F.col(name)) for name in NUMERIC_ODDS_COLUMNS]
    overround = F.col("overround")
    return (
        with_numeric_odds(df, odds_cols)
        .withColumn("overround", sum_columns(raw_probs))
        .withColumn("overround", F.when(overround != 0, finite_or_null(overround)))
        .withColumns(
            {
                name: raw_prob / overround
                for name, raw_prob in zip(IMPLIED_PROB_COLUMNS, raw_probs)
            }
        )
    )


def filter_valid_odds(
    df: DataFrame, odds_cols: Sequence[str] = ODDS_COLUMNS
) -> DataFrame:
    """Add implied probabilities and drop the rows for which they cannot be computed."""
    return filter_without_pushdown(
        with_implied_probabilities(df, odds_cols), F.col("overround").isNotNull()
    )
