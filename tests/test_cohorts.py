"""Tests for lookups, cohort extracts and approximate aggregates whose results cannot be expressed in SQL."""

import json
from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    parse_timestamp,
    create_df,
    plan_of,
    read_records,
    collect_records,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from wardline.operators.id_sets import filter_tables_by_ids
from wardline.plans.cohorts import (
    MANIFEST_FILE,
    cohort_extract,
    extract_cohort,
    stay_lookup_json,
)
from wardline.plans.common_sql import STAYS, number
from wardline.plans.estimates import approx_stays_per_lab, approx_vitals_quantiles
from wardline.plans.features import build_from_export
from wardline.schema import STAY_ID
from wardline.session import default_settings
from wardline.sources.csv_files import read_csv, save_export
from wardline.sources.tables import load_tables


def test_lookup_json_round_trips_to_feature_records(spark, data_dir, features):
    records = {record[STAY_ID]: record for record in collect_records(features)}
    requests = {
        row["request_id"]: row[STAY_ID]
        for row in read_records(data_dir, "prediction_requests")
    }
    responses = collect_sorted_rows(stay_lookup_json(spark, data_dir))
    assert [response[:2] for response in responses] == sorted(requests.items())
    for _, stay_id, count, payload in responses:
        if stay_id in records:
            assert count == 1 and json.loads(payload, object_pairs_hook=list) == [
                list(records[stay_id].items())
            ]
        else:
            assert (count, payload) == (0, "[]")


def test_extract_writes_manifest_and_reproduces_features(
    spark, data_dir, features, tmp_path
):
    cohort_df = create_df(
        spark, f"{STAY_ID} bigint", [(1,), (1,), (3,), (97,), (None,)]
    )
    path = Path(
        extract_cohort(
            load_tables(spark, data_dir), cohort_df, str(tmp_path / "extract")
        )
    )

    manifest = json.loads((path / MANIFEST_FILE).read_text())
    assert manifest["patient_count"] == 2 and all(
        (path / file).exists() for file in manifest["files_extracted"]
    )
    assert_rows(spark.read.json(str(path / manifest["patient_ids_file"])), [(1,), (3,)])
    rebuilt = build_from_export(
        spark, str(tmp_path / "extract"), str(tmp_path / "features")
    )
    assert_rows(
        rebuilt.table, collect_sorted_rows(features.filter(f"{STAY_ID} IN (1, 3)"))
    )


def test_extract_avoids_shuffle_when_cohort_exceeds_broadcast_threshold(
    spark, data_dir, tmp_path, monkeypatch
):
    tables, plans = load_tables(spark, data_dir), []

    def explain_and_save(spark, filtered_tables, output_dir):
        plans.extend(map(plan_of, filtered_tables.values()))
        save_export(spark, filtered_tables, output_dir)

    monkeypatch.setattr("wardline.plans.cohorts.save_export", explain_and_save)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        extract_cohort(tables, tables["patient"], str(tmp_path))
    assert len(plans) == 5 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )


def test_large_extract_limits_rows_per_file_and_scans_each_table_once(
    spark, tmp_path, monkeypatch
):
    # Synthetic lab names that could be misparsed as CSV field or record delimiters.
    lab_names = ["a\nb", "a\r\nb", "a\rb", "\n", '"', 'x",\n9,1,"y', "\\", "", None]
    labs = [
        (labid, stay_id, name, None, None, parse_timestamp("03-10 02:30"))
        for labid, name in enumerate(lab_names)
        for stay_id in (1, 2)
    ]
    rows = {
        "patient": [(stay_id, None, None, None, None) for stay_id in (1, 2, 3)],
        "prediction_requests": [
            (1, 1, stay_id, parse_timestamp("03-10 02:30"))
            for stay_id in (1, 1, 2, 97, None)
        ],
        "apache_vars": [(1,), (1,), (3,), (None,)],
        "labs": 2 * labs
        + [
            (99, stay_id, "wbc", None, None, parse_timestamp("03-10 02:30"))
            for stay_id in (3, 97, None)
        ],
    }
    monkeypatch.setitem(read_csv.__kwdefaults__, "split_bytes", 1)
    monkeypatch.setattr("wardline.plans.cohorts.EXTRACT_FILE_ROWS", 10)
    counts_df = cohort_extract(
        spark, write_tables(tmp_path / "tables", rows), str(tmp_path / "extract")
    )

    assert (
        plan_of(counts_df).count("FileScan")
        == plan_of(counts_df).count("FileScan csv")
        == 5
    )
    assert len(list(tmp_path.glob("extract/lab.csv/part-*"))) == 4
    non_empty_counts = [
        ("patient", 2, 5, 2),
        ("apache_vars", 2, 1, 1),
        ("labs", 36, 6, 2),
    ]
    assert_rows(
        counts_df, [*non_empty_counts, ("apache_result", 0, 4, 0), ("vitals", 0, 7, 0)]
    )


@pytest.mark.parametrize(
    "kind, max_broadcast", [("bigint", 100), ("bigint", 0), ("string", 100)]
)
def test_filter_tables_by_ids_returns_exactly_matching_rows(spark, kind, max_broadcast):
    filter_keys = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        0,
        31,
        32,
        63,
        64,
        2**40 + 1,
        2**63 - 1,
        None,
    ]
    table_keys = [*filter_keys, *range(-130, 130), 2**40, 2**63 - 2, 1 - 2**63]
    if kind == "string":
        filter_keys, table_keys = (
            [None if key is None else str(key) for key in keys]
            for keys in (filter_keys, table_keys)
        )
    df = create_df(spark, f"place bigint, key {kind}", enumerate(table_keys))
    filtered_tables = filter_tables_by_ids(
        {"rows": df},
        create_df(spark, f"key {kind}", zip(filter_keys)),
        "key",
        max_broadcast,
    )
    assert_rows(
        filtered_tables["rows"],
        [
            (i, key)
            for i, key in enumerate(table_keys)
            if key is not None and key in filter_keys
        ],
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimates = collect_sorted_rows(approx_vitals_quantiles(spark, data_dir))
    assert len(estimates) == 3 * 2 * 5
    for measure, expired, percentile, count, estimate in estimates:
        sql = f"""
            WITH {STAYS} SELECT {number(measure)} AS x FROM vitals JOIN stays USING ({STAY_ID})
            WHERE expired = {expired} AND x NOT NULL ORDER BY x
        """
        values = run_sql(sql, data_dir)["x"].to_pylist()
        assert count == len(values) and estimate in values
        assert 100 * bisect_left(values, estimate) / count <= percentile + 0.5
        assert 100 * bisect_right(values, estimate) / count >= percentile - 0.5


def test_approx_stay_count_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark, tmp_path
):
    labs_df = spark.range(200_000).selectExpr(
        f"id * 7 AS {STAY_ID}", "'sodium' AS labname"
    )
    estimates = []
    for batch_df in (labs_df.coalesce(1), labs_df.repartition(5)):
        batch_df.write.parquet(str(tmp_path / "labs.parquet"), mode="append")
        estimates.append(
            approx_stays_per_lab(spark, str(tmp_path)).first().approx_stays
        )
    assert estimates[0] == estimates[1] and abs(estimates[0] - 200_000) < 6_000
