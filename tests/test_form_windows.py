"""Tests for computing team form over multiple window sizes at once."""

import pytest

from matchform import settings
from matchform.columns import FORM_MEANS
from matchform.operators import form
from matchform.operators.model_table import with_kickoff
from tests.made_up import to_arrow_table, match


@pytest.mark.parametrize("slice_rows", [100, 1_000])
def test_long_windows_are_computed_exactly_from_running_totals(
    spark, configure, slice_rows
):
    configure(settings.MIN_SLICE_ROWS, slice_rows)
    rows = [match(n, n // 2, "A", f"Club {n % 7}", (n % 5, n % 3)) for n in range(400)]
    matches = with_kickoff(spark.createDataFrame(to_arrow_table("raw_matches", rows)))
    form_cols = ["n_previous", *FORM_MEANS]
    key_cols = ["match_id", "is_home"]
    multi_window_df = form.compute_team_form_windows(matches, [3, 38])
    actual = multi_window_df.select(
        *key_cols, *(form.windowed_column_name(name, 38) for name in form_cols)
    )
    expected = form.compute_team_form(matches, window=38).select(*key_cols, *form_cols)
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert (
        "RowFrame, -38" not in actual._jdf.queryExecution().optimizedPlan().toString()
    )
