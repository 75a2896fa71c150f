"""Tests for feature table builds from Parquet and CSV, and for incremental updates."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, lit, month, rand

from tests.support import (
    assert_rows,
    parse_timestamp,
    create_df,
    plan_of,
    collect_sorted_rows,
)
from wardline.operators.features import ICU_FEATURE_SPEC, build_features
from wardline.operators.filters import filter_rows
from wardline.operators.summaries import KeywordAggregator, MeasureAggregator
from wardline.plans.deliveries import CurrentPredictions, LiveFeatureTable
from wardline.plans.features import (
    build_from_export,
    feature_table,
    leak_free_json_export,
    open_features,
)
from wardline.schema import FEATURE_SCHEMA, OUTCOME_COLUMNS, STAY_ID
from wardline.sources.csv_files import save_export
from wardline.sources.tables import MissingInputError, load_tables

# Synthetic export with no row IDs or timestamps and an arbitrary column order.
MINIMAL_EXPORT = {
    "patient.csv": "patientunitstayid,age,gender,admissionheight,admissionweight\n"
    "1,70,Female,160.0,60.0\n2,45.0,Male,180.0,82.5\n3,> 89,,,70.0\n",
    "apachePatientResult.csv": "patientunitstayid,actualicumortality,actualiculos\n"
    "1,EXPIRED,2.5\n1,ALIVE,1.0\n2,ALIVE,1.0\n2,EXPIRED,9.0\n99,ALIVE,1.0\n",
    "apacheApsVar.csv": "patientunitstayid\n1\n1\n2\n",
    "lab.csv": "labname,rowid,patientunitstayid\nWBC count,1,1\ntotal bilirubin,2,1\n,3,2\nglucose,4,99\n",
    "vitalPeriodic.csv": "temperature,patientunitstayid,heartrate,systemicsystolic\r\n"
    "36.5,1,80,120\r\n37.126,1,91,\r\n,2,60,100\r\n,2,61,bad\r\n,2,61,110\r\n",
}
NO_FLAGS = (False,) * 5
MINIMAL_EXPORT_FEATURES = [
    (1, 70, "Female", 160.0, 60.0, "EXPIRED", 2.5, 2, True, False, False, True, False)
    + (85.5, 91.0, 120.0, 120.0, 36.81, 37.126, True),
    (
        2,
        45,
        "Male",
        180.0,
        82.5,
        "ALIVE",
        1.0,
        1,
        *NO_FLAGS,
        60.67,
        61.0,
        105.0,
        110.0,
        None,
        None,
        False,
    ),
    (
        3,
        None,
        None,
        None,
        70.0,
        None,
        None,
        None,
        *NO_FLAGS,
        None,
        None,
        None,
        None,
        None,
        None,
        False,
    ),
]


@pytest.fixture
def tables(spark, data_dir):
    return load_tables(spark, data_dir)


def test_minimal_export_produces_expected_features(spark, tmp_path):
    for name, text in MINIMAL_EXPORT.items():
        (tmp_path / name).write_bytes(text.encode())
    published = build_from_export(spark, str(tmp_path), str(tmp_path / "out"), "bare")
    assert published.row_count == 3 and published.table.dtypes == list(
        FEATURE_SCHEMA.items()
    )
    assert_rows(spark.table("bare"), MINIMAL_EXPORT_FEATURES)


def test_csv_build_with_reordered_columns_is_idempotent_and_matches_parquet(
    spark, tables, features, tmp_path
):
    export_dir = str(tmp_path / "export")
    output_dir = str(tmp_path / "out")
    save_export(
        spark,
        {name: table.select(table.columns[::-1]) for name, table in tables.items()},
        export_dir,
    )
    for _ in range(2):
        build_from_export(spark, export_dir, output_dir)
    assert_rows(
        open_features(spark, output_dir), collect_sorted_rows(features), tolerance=0
    )


def test_reports_all_missing_tables_without_writing_output(spark, tables, tmp_path):
    tables["patient"].write.parquet(str(tmp_path / "patient.parquet"))
    with pytest.raises(MissingInputError) as exc_info:
        feature_table(spark, str(tmp_path), str(tmp_path / "out"))
    assert set(exc_info.value.missing) == {
        "apache_result",
        "apache_vars",
        "labs",
        "vitals",
    }
    assert not (tmp_path / "out").exists()


def test_missing_columns_affect_only_dependent_features(tables, features, caplog):
    tables.update(
        labs=tables["labs"].drop("labname"),
        vitals=tables["vitals"].drop("systemicsystolic"),
    )
    with caplog.at_level(logging.WARNING):
        result_df = build_features(tables)
    assert (
        "Labs could not be processed" in caplog.text
        and "systemicsystolic" in caplog.text
    )
    expected_columns = [
        name
        for name in features.columns
        if not name.startswith(("has_", "systemicsystolic"))
    ]
    assert result_df.columns == expected_columns
    assert_rows(
        result_df,
        collect_sorted_rows(
            features.withColumn("lab_count", lit(0)).select(expected_columns)
        ),
    )


def test_empty_measurement_tables_preserve_schema(tables, features):
    tables.update(labs=tables["labs"].limit(0), vitals=tables["vitals"].limit(0))
    result_df = build_features(tables)
    assert (
        result_df.dtypes == features.dtypes
        and result_df.filter(isnull("lab_count")).count() == features.count()
    )


def test_build_ignores_row_order_and_duplicate_outcome_rows(tables, features):
    tables["apache_result"] = tables["apache_result"].union(tables["apache_result"])
    shuffled = {
        name: table.repartition(5).sortWithinPartitions(rand(1))
        for name, table in tables.items()
    }
    assert_rows(build_features(shuffled), collect_sorted_rows(features), tolerance=0)


def test_feature_spec_supports_custom_column_names(spark):
    spec = replace(
        ICU_FEATURE_SPEC,
        key="id",
        mortality="end",
        labs=KeywordAggregator("test", ("ck",), "tests"),
        vitals=MeasureAggregator(("o2",)),
    )
    tables = {
        "patient": create_df(spark, "id bigint, score bigint", [(1, 5)]),
        "apache_result": create_df(spark, "id bigint, end string", [(1, "Expired")]),
        "apache_vars": create_df(spark, "id bigint, score bigint", [(1, 7), (1, 7)]),
        "labs": create_df(spark, "id bigint, test string", [(1, "CK")]),
        "vitals": create_df(
            spark, "id bigint, o2 double", [(1, 90.0), (1, float("nan"))]
        ),
    }
    result_df = build_features(tables, spec)
    assert result_df.columns == [
        "id",
        "score",
        "end",
        "score_right",
        "tests",
        "has_ck",
        "o2_mean",
        "o2_max",
        "expired",
    ]
    assert_rows(result_df, [(1, 5, "Expired", 7, 1, True, 90.0, 90.0, True)])


def test_build_scans_each_table_once_with_key_pushdown_and_no_python_udfs(tables):
    plan = plan_of(build_features(tables).filter(col(STAY_ID) == 1))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 4 and all(
        "EqualTo(patientunitstayid,1)" in scan for scan in scans
    )
    assert "Python" not in plan and "received_at" not in plan


def test_json_export_preserves_nulls_and_excludes_outcomes(spark, data_dir, tmp_path):
    leak_free_json_export(spark, data_dir, str(tmp_path))
    text = "".join(path.read_text() for path in Path(tmp_path).rglob("part-*.json"))
    assert '"age":null' in text and not any(
        f'"{name}"' in text for name in OUTCOME_COLUMNS
    )


def test_incremental_merges_are_idempotent_and_match_full_build(
    spark, tables, features, tmp_path
):
    live_table = LiveFeatureTable(spark, str(tmp_path))
    live_table.admit(tables)
    before_march = month("received_at") < 3
    for label, condition in {"winter": before_march, "spring": ~before_march}.items():
        assert live_table.merge_delivery(
            tables["labs"].filter(condition), tables["vitals"].filter(condition), label
        )
    assert not live_table.merge_delivery(tables["labs"], tables["vitals"], "spring")
    live_table.admit(tables)

    assert_rows(
        open_features(spark, str(tmp_path)), collect_sorted_rows(features), tolerance=0
    )
    audit_df = (
        live_table.read()
        .filter(col(STAY_ID).isin(1, 3, 4))
        .select(STAY_ID, "deliveries", "last_received_at")
    )
    assert_rows(
        audit_df,
        [
            (1, 2, parse_timestamp("04-01 00:00")),
            (3, 1, parse_timestamp("01-02 00:00")),
            (4, 0, None),
        ],
    )


def test_late_arriving_outcomes_update_existing_stays(
    spark, tables, features, tmp_path
):
    live_table = LiveFeatureTable(spark, str(tmp_path))
    outcomes_df = tables["apache_result"]
    live_table.admit(
        {**tables, "apache_result": outcomes_df.filter("resultid % 3 = 0")}
    )
    live_table.merge_delivery(tables["labs"], tables["vitals"], "all")
    live_table.admit(
        {
            **tables,
            "patient": tables["patient"].limit(0),
            "apache_result": outcomes_df.filter("resultid % 3 != 0"),
        }
    )
    assert_rows(live_table.features(), collect_sorted_rows(features), tolerance=0)


def test_extra_numeric_export_columns_compare_numerically_after_reload(spark, tmp_path):
    files = {
        "patient.csv": f"{STAY_ID},ward\n1,007\n2,W2\n",
        "apachePatientResult.csv": f"{STAY_ID},actualicumortality\n1,ALIVE\n",
        "apacheApsVar.csv": f"{STAY_ID},apachescore\n1,9\n2,120\n",
        "lab.csv": f"{STAY_ID},labname\n",
        "vitalPeriodic.csv": f"{STAY_ID},heartrate\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    build_from_export(spark, str(tmp_path), str(tmp_path / "out"))
    high_score_df = filter_rows(
        open_features(spark, str(tmp_path / "out")), "apachescore", ">", "50"
    )
    assert_rows(high_score_df.select(STAY_ID, "ward", "apachescore"), [(2, "W2", 120)])


def test_prediction_upsert_keeps_latest_valid_reply(spark, tmp_path):
    def make_reply(reply_id, stay_id, label, day):
        # Synthetic model reply.
        return (
            reply_id,
            1,
            stay_id,
            "m",
            f'{{"patient_id": 0, "prediction": "{label}"}}',
            parse_timestamp(f"01-0{day} 00:00"),
        )

    first_batch = [
        make_reply(1, 1, "EXPIRED", 2),
        make_reply(2, 2, "EXPIRED", 2),
        make_reply(3, None, "EXPIRED", 2),
    ]
    ignored_replies = [make_reply(4, 1, "SURVIVED", 1), make_reply(5, 1, "maybe", 3)]
    second_batch = [
        *ignored_replies,
        make_reply(6, 2, "SURVIVED", 2),
        make_reply(7, 3, "EXPIRED", 1),
    ]
    predictions = CurrentPredictions(spark, str(tmp_path))
    for batch in (first_batch, second_batch, first_batch):
        predictions.merge_replies(create_df(spark, "model_replies", batch))
    stored_df = predictions.read().select(STAY_ID, "reply_id", "predicted")
    assert_rows(stored_df, [(1, 1, "EXPIRED"), (2, 6, "SURVIVED"), (3, 7, "EXPIRED")])
