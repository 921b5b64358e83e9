"""Test the study jobs and their CLI end to end, from raw files to written outputs."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from matchform import cli
from matchform.columns import CSV_COLUMNS, FEATURES, MATCH_INFO_COLUMNS
from matchform.jobs import studies
from matchform.ml.boosting import BoostedTrees
from matchform.ml.validation import FULL_CLASSIFIERS
from matchform.plans import features_sql
from matchform.sources import raw_folder, tables
from matchform.sources.outputs import Outputs
from tests.brute_force import logistic_probabilities, read_csv
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import write_tables

FAST_CLASSIFIERS = {**FULL_CLASSIFIERS, "boosted_trees": BoostedTrees(n_rounds=15)}


@pytest.fixture(scope="module")
def parsed_files(sample_dir):
    archive = pq.read_table(tables.parquet_path(sample_dir, "season_files")).sort_by(
        "file_name"
    )
    csv_files = (
        file for file in archive.to_pylist() if file["file_name"].endswith(".csv")
    )
    return {file["file_name"]: read_csv(file["file_bytes"]) for file in csv_files}


@pytest.fixture(scope="module")
def parsed_dir(parsed_files, tmp_path_factory):
    """Write the sample files parsed by Python's CSV reader as `raw_matches` and return the directory."""
    matches = [
        {column: record.get(header) for header, column in CSV_COLUMNS.items()}
        | {"match_id": 10_000 * file_no + row_no, "source_file": file_name}
        | {
            goal_col.lower(): int(float(record[goal_col]))
            for goal_col in {"FTHG", "FTAG"} & set(record)
        }
        for file_no, (file_name, (_, records)) in enumerate(parsed_files.items())
        for row_no, record in enumerate(records, 1)
    ]
    return write_tables(tmp_path_factory.mktemp("parsed"), {"raw_matches": matches})


@pytest.fixture(scope="module")
def expected(parsed_dir):
    """Return the model table computed by DuckDB from the sample files."""
    sql = f"{features_sql.FEATURE_CTES} SELECT *, match_id % 10000 AS row_no FROM model"
    return run_sql(sql, parsed_dir)


@pytest.fixture(scope="module")
def raw(spark, sample_dir):
    return raw_folder.unpack(tables.season_files(spark, sample_dir))


def read_output_csv(output_dir, name: str) -> pd.DataFrame:
    return pd.read_csv(output_dir / f"{name}.csv")


def test_export_cv_results_overwrites_previous_output(spark, raw, expected, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.csv_report("cv_metrics", spark.range(9), "id")
    result = (
        studies.export_cv_results(raw, outputs, FAST_CLASSIFIERS).toArrow().to_pandas()
    )
    run_metadata = {"n_rows": expected.num_rows, "n_splits": 5, "random_state": 42}
    assert result[list(run_metadata)].to_dict("records") == [run_metadata] * 3
    assert (
        result.model_name.tolist() == sorted(FAST_CLASSIFIERS)
        and (result.accuracy_mean > 0.4).all()
    )
    pd.testing.assert_frame_equal(
        read_output_csv(tmp_path, "cv_metrics"), result.iloc[:, :9]
    )
    class_balance = (
        expected.to_pandas().y_ftr.value_counts(normalize=True).round(4).to_dict()
    )
    assert json.loads((tmp_path / "cv_meta.json").read_text()) == run_metadata | {
        "class_balance": class_balance
    }
    best_model = result.loc[result.accuracy_mean.idxmax()]
    formatted_accuracy = read_output_csv(tmp_path, "cv_table").accuracy[0]
    assert (
        formatted_accuracy
        == f"{best_model.accuracy_mean:.3f} ± {best_model.accuracy_std:.3f}"
    )


def test_output_table_only_overwrites_previous_results(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    assert [outputs.table("result", spark.range(n)).count() for n in (3, 2)] == [3, 2]
    spark.range(5).write.parquet(outputs.path("matches"))
    with pytest.raises(FileExistsError):
        outputs.table("matches", spark.range(1))
    assert pq.read_table(tmp_path / "matches").num_rows == 5


def test_diagnose_reports_ranking_and_per_class_metrics(spark, raw, expected, tmp_path):
    result = (
        studies.diagnose(raw, Outputs(spark, str(tmp_path)), FAST_CLASSIFIERS)
        .toArrow()
        .to_pandas()
    )
    class_sizes = expected.to_pandas().y_ftr.value_counts()[list("HDA")]
    ranking = read_output_csv(tmp_path, "ranking")
    assert ranking.model_rank.tolist() == [1, 2, 3]
    assert ranking.accuracy_mean.is_monotonic_decreasing
    for rank, model_name in enumerate(ranking.model_name, 1):
        class_metrics = (
            result[result.model_name == model_name]
            .set_index("true_class")
            .loc[list("HDA")]
        )
        confusion = class_metrics[["n_pred_h", "n_pred_d", "n_pred_a"]].to_numpy()
        assert set(class_metrics.model_rank) == {rank}
        assert (
            class_metrics.support.tolist()
            == confusion.sum(axis=1).tolist()
            == class_sizes.tolist()
        )
        assert_allclose(
            class_metrics.class_precision, confusion.diagonal() / confusion.sum(axis=0)
        )
        assert_allclose(
            class_metrics.class_recall, confusion.diagonal() / confusion.sum(axis=1)
        )
    assert read_output_csv(
        tmp_path, "confusion_matrices"
    ).row_share.sum() == pytest.approx(9)
    best_model_report = read_output_csv(tmp_path, "best_model_report")
    assert best_model_report.model_name.tolist() == [ranking.model_name[0]] * 6


def test_fixture_forecasts_use_best_classifier(
    spark, raw, parsed_dir, expected, tmp_path
):
    candidates = {
        "a stump": BoostedTrees(1, 1, max_bins=1),
        "logreg": FAST_CLASSIFIERS["logreg"],
    }
    forecasts = studies.forecast_with_best(
        raw, Outputs(spark, str(tmp_path)), candidates
    )
    assert read_output_csv(tmp_path, "ranking").model_name.tolist() == [
        "logreg",
        "a stump",
    ]
    fixtures_df = run_sql(features_sql.FIXTURE_FEATURES, parsed_dir).to_pandas()
    scorable_df = fixtures_df.dropna(subset=FEATURES)
    probabilities = logistic_probabilities(scorable_df, expected.to_pandas(), FEATURES)
    expected_forecasts = [
        (match_id % 10_000, "logreg", expected.num_rows, "HDA"[p.argmax()], *p.tolist())
        for match_id, p in zip(scorable_df.match_id, probabilities)
    ]
    assert expected_forecasts
    assert_same_rows(
        forecasts.drop("source_file", *MATCH_INFO_COLUMNS), expected_forecasts, 1e-7
    )


def test_smoke_run_fits_all_classifiers_on_sample(spark, raw, tmp_path):
    result = studies.smoke_test(
        raw, Outputs(spark, str(tmp_path)), n_rows=600
    ).collect()
    assert [row[:3] for row in result] == [
        (name, 600, 3) for name in sorted(FAST_CLASSIFIERS)
    ]
    assert all(min(row.accuracy_mean, row.f1_macro_mean) > 1 / 3 for row in result)


def test_cli_runs_query_and_rejects_input_without_csv_files(
    spark, sample_dir, tmp_path, capsys
):
    cli.main(["query", "cv_summary", sample_dir, "--output", str(tmp_path)])
    assert "always_home" in capsys.readouterr().out
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        "cv_metrics.csv",
        "result",
    }
    with pytest.raises(SystemExit, match="no CSV file"):
        cli.main(["explore", str(tmp_path / "result"), str(tmp_path)])
