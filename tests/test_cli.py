"""Tests for the CLI, run in-process using the test SparkSession."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import read_records
from wardline.cli import main
from wardline.plans.flows import CASE_REVIEW
from wardline.schema import SCHEMAS
from wardline.sources.stored import StoredTable


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a command, asserts that it succeeds and returns its stdout lines."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


def test_build_csv_fails_and_lists_all_missing_exports(spark, tmp_path, capsys):
    (tmp_path / "patient.csv").write_text("patientunitstayid\n1\n")
    assert main(["build-csv", str(tmp_path), str(tmp_path / "out")]) == 1
    assert (
        "lab.csv, vitalPeriodic.csv, apachePatientResult.csv, apacheApsVar.csv"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()


def test_build_then_query_then_predict(spark, run, data_dir, tmp_path):
    table_path = tmp_path / "features"
    run("build", data_dir, table_path)
    assert len(run("schema", table_path)) == 20
    assert [
        json.loads(line)["patientunitstayid"]
        for line in run("show", table_path, "-n", 2)
    ] == [-10, 1]

    (output_path,) = run(
        "select", table_path, "gender", "contains", "mAle", tmp_path / "selected"
    )
    assert [row.age for row in spark.read.json(output_path).collect()] == [45]
    assert (
        main(
            ["select", str(table_path), "age", "==", "old", str(tmp_path / "selected")]
        )
        == 1
    )

    summary_rows = [
        json.loads(line)
        for line in run(
            "predict", data_dir, table_path, tmp_path / "predicted", "--offline"
        )
    ]
    request_ids = {
        row["request_id"] for row in read_records(data_dir, "prediction_requests")
    }
    assert sum(row["answers"] for row in summary_rows) == len(request_ids)


def test_loads_models_from_config_file(run, data_dir, tmp_path):
    config_path = tmp_path / "models.toml"
    config_path.write_text("""
        assessor.callable = "wardline.models.offline:TEXT"
        planner.callable = "wardline.models.offline:TEXT"
    """)
    counts = [
        json.loads(line)
        for line in run(
            "plan-meals", data_dir, tmp_path / "out", "--models", config_path
        )
    ]
    assert {count["failed_stage"] for count in counts} == {
        None,
        "assessment",
        "meal_plan",
    }
    assert (
        main(
            [
                "make-media",
                data_dir,
                str(tmp_path / "media"),
                "--models",
                str(config_path),
            ]
        )
        == 1
    )


def test_offline_models_require_explicit_opt_in(data_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["plan-meals", data_dir, str(tmp_path)])


def test_report_writes_output_and_stored_table(spark, run, data_dir, tmp_path):
    (output_path,) = run("report", "reply_defect_audit", data_dir, tmp_path)
    assert (
        "verdict" in spark.read.parquet(output_path).columns
        and StoredTable(spark, str(tmp_path / "saved")).exists()
    )


def test_merges_delivery_and_lists_superseded_parts(run, data_dir, tmp_path):
    run("merge-delivery", data_dir, "january", tmp_path)
    assert json.loads(run("show", tmp_path, "-n", 2)[1])["lab_count"] == 6
    assert run("superseded", tmp_path) == []
    run("build", data_dir, tmp_path)
    assert len(run("superseded", tmp_path)) == 2


@pytest.fixture(scope="module")
def places(spark, data_dir, features, tmp_path_factory):
    """Map path placeholders to a landing directory with every table, a stored feature table and the data directory."""
    landing_dir = tmp_path_factory.mktemp("streams")
    for name in SCHEMAS:
        (landing_dir / name).mkdir()
        shutil.copy(f"{data_dir}/{name}.parquet", landing_dir / name)
    StoredTable(spark, str(landing_dir / "features")).replace(features)
    return {
        "LANDING": landing_dir,
        "FEATURES": landing_dir / "features",
        "DATA": data_dir,
    }


@pytest.mark.parametrize(
    "line",
    [
        "stream-features LANDING DATA",
        "stream-labs --files-per-batch 1 LANDING",
        "stream-vitals LANDING",
        "stream-predictions --offline LANDING FEATURES",
        "stream-scores LANDING FEATURES",
        "stream-waits LANDING",
        "stream-payloads LANDING",
        "stream-meals --offline LANDING",
    ],
)
def test_stream_processes_available_data_and_stops(spark, run, places, tmp_path, line):
    run(*(places.get(arg, arg) for arg in line.split()), tmp_path)
    assert not spark.streams.active
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        > 0
    )


@pytest.mark.parametrize(
    "line",
    [
        "answer DATA FEATURES",
        "predict-payloads --offline DATA",
        "refresh --offline FEATURES",
        "merge-outcomes DATA 1",
        "report --features FEATURES cohort_lookup DATA",
    ],
)
def test_batch_job_writes_results_and_prints_output(run, places, tmp_path, line):
    assert run(*(places.get(arg, arg) for arg in line.split()), tmp_path) and any(
        tmp_path.rglob("part-*")
    )


def test_runs_flow_from_config_file(spark, run, data_dir, tmp_path):
    run("run-flow", f"{data_dir}/topic_briefs.parquet", CASE_REVIEW, tmp_path)
    assert not StoredTable(spark, str(tmp_path / "review")).read().isEmpty()
