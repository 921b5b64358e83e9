"""Test the storage location and cleanup of scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from matchform.operators.form import to_team_games
from matchform.operators.model_table import model_table, parse_matches
from matchform.operators.rows import create_local_table
from matchform.sources import scratch, tables
from tests.made_up import to_arrow_table, match


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_table(
        spark, pairs, "name string, amount int"
    ).coalesce(1)


@pytest.fixture
def load(spark):
    return lambda *matches: spark.createDataFrame(
        to_arrow_table("raw_matches", list(matches))
    )


def test_scratch_tables_use_checkpoint_dir_and_temporary_tables_are_deleted(
    spark, rows
):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    persistent_path = get_first_input_file(scratch.materialize(rows(("a", 1))))
    with scratch.temporarily_materialized(rows(("a", 1))) as temp_df:
        temp_path = get_first_input_file(temp_df)
    for path in (persistent_path, temp_path):
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert persistent_path.exists() and not temp_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
