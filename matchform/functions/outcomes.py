"""Column expressions for match results, class codes, league points and seasons."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.columns import CLASS_CODES, OUTCOMES

_PADDED_RESULT = r"\A\p{IsWhite_Space}*+([HDAhda])\p{IsWhite_Space}*+\z"
_FIRST_MONTH_OF_SEASON = 7


def clean_result(text: Column) -> Column:
    """Normalize to H, D or A, ignoring case and surrounding whitespace; null if invalid."""
    normalized = F.translate(F.regexp_extract(text, _PADDED_RESULT, 1), "hda", "HDA")
    return F.when(text.isin(*OUTCOMES), text).when(
        text.rlike(_PADDED_RESULT), normalized
    )


def encode_label(outcome: Column) -> Column:
    """Encode H, D, A as 0, 1, 2, regardless of class frequency. Other values become null."""
    return F.coalesce(
        *(F.when(outcome == name, code) for code, name in enumerate(OUTCOMES))
    )


def decode_label(label: Column) -> Column:
    """Decode 0, 1, 2 to H, D, A. Other values become null."""
    return select_by_class(label, [F.lit(name) for name in OUTCOMES])


def select_by_class(label: Column, values: Sequence[Column]) -> Column:
    """Select the entry of `values` (one per class) indexed by the class code `label`."""
    return F.coalesce(*(F.when(label == code, values[code]) for code in CLASS_CODES))


def argmax_class(probability_cols: Sequence[str]) -> Column:
    """Return the code of the most probable class, breaking ties by lowest code."""
    home, draw, away = map(F.col, probability_cols)
    return (
        F.when((home >= draw) & (home >= away), 0)
        .when(draw >= away, 1)
        .when(away > draw, 2)
    )


def result_from_score(home_goals: Column, away_goals: Column) -> Column:
    """Derive the outcome from the score; null if either goal count is null."""
    return _by_comparison(home_goals, away_goals, *OUTCOMES)


def league_points(goals_for: Column, goals_against: Column) -> Column:
    """Return 3 points for a win, 1 for a draw and 0 for a loss."""
    return _by_comparison(goals_for, goals_against, 3, 1, 0)


def _by_comparison(
    left: Column, right: Column, if_greater, if_equal, if_less
) -> Column:
    return (
        F.when(left > right, if_greater)
        .when(left == right, if_equal)
        .when(left < right, if_less)
    )


def season_year(kickoff: Column) -> Column:
    """Return the start year of the season containing `kickoff`. Seasons begin on 1 July."""
    return F.year(kickoff) - (F.month(kickoff) < _FIRST_MONTH_OF_SEASON).cast("int")
