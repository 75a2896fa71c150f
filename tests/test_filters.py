"""Tests for typed filters, applied individually and as batches of saved filters."""

import json
import math
import re
import shutil
from collections import Counter
from datetime import date
from fractions import Fraction
from operator import eq, ge, gt, le, lt, ne
from statistics import fmean

import pytest

from tests.support import (
    assert_rows,
    parse_timestamp,
    create_df,
    plan_of,
    read_records,
    collect_records,
)
from wardline.operators import saved_filters
from wardline.operators.filters import FilterError, filter_rows
from wardline.operators.saved_filters import validate_filters, parse_strict_json
from wardline.plans.answers import published_table_answers
from wardline.plans.cohorts import cohort_lookup, stay_lookup_json
from wardline.plans.filtering import (
    filter_cohort_outcomes,
    filter_request_answers,
    filter_request_validation,
)
from wardline.schema import FEATURE_SCHEMA, STAY_ID
from wardline.sources.json_files import read_json
from wardline.sources.stored import StoredTable
from wardline.sources.scratch import materialize_union

COMPARISON_OPERATORS = {"==": eq, "!=": ne, ">": gt, "<": lt, ">=": ge, "<=": le}


@pytest.fixture(scope="module")
def people(spark):
    return create_df(
        spark,
        "id bigint, age int, gender string, `weight.kg` double, expired boolean, admitted date",
        [
            (1, 70, "Female", 60.0, True, date(2024, 1, 5)),
            (2, 45, "Male", 82.5, False, date(2024, 2, 5)),
            (3, 57, "Female", 70.0, True, None),
            (4, 81, "Male", None, False, None),
            (5, 0, None, 58.0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("column", "comparison", "value", "ids"),
    [
        ("id", "==", "3", [3]),
        ("age", ">=", 57.9, [1, 3, 4]),
        ("age", "==", -0.9, [5]),
        ("age", "<", 10**30, [1, 2, 3, 4, 5]),
        ("weight.kg", "<", "60.5", [1, 5]),
        ("weight.kg", "<", 10**400, [1, 2, 3, 5]),
        ("gender", "!=", "Male", [1, 3]),
        ("gender", ">", 5, [1, 2, 3, 4]),
        ("gender", "contains", "male", [1, 3]),
        ("gender", "contains", "^M", [2, 4]),
        ("age", "contains", "7", [1, 3]),
        ("admitted", "contains", "-02-", [2]),
        ("admitted", "<", date(2024, 2, 1), [1]),
        ("admitted", "in", ["2024-02-05"], [2]),
        ("expired", "==", "YES", [1, 3]),
        ("expired", "==", "y", [2, 4]),
        ("expired", "!=", 2.5, [2, 4]),
        ("age", "in", [0, 45.0, 57.5, None], [2, 5]),
        ("age", "in", [], []),
    ],
)
def test_filter_value_is_cast_to_column_type(people, column, comparison, value, ids):
    assert_rows(
        filter_rows(people, column, comparison, value).select("id"),
        [(id_,) for id_ in ids],
    )


@pytest.mark.parametrize(
    ("column", "comparison", "value", "status"),
    [
        ("AGE", "like", None, "unknown_column"),
        ("age", "in", 33, "not_a_list"),
        ("age", "like", "57.9", "bad_value"),
        ("age", "==", math.nan, "bad_value"),
        ("gender", "==", None, "bad_value"),
        ("admitted", "<", "yesterday", "bad_value"),
        ("age", "like", 1, "unknown_operator"),
        ("age", "in", ["33"], "filter_failed"),
        ("gender", "contains", "(", "filter_failed"),
    ],
)
def test_reports_first_validation_error(people, column, comparison, value, status):
    with pytest.raises(FilterError) as exc_info:
        filter_rows(people, column, comparison, value)
    assert exc_info.value.status == status


def test_timestamp_ntz_filter_ignores_session_time_zone(spark):
    df = create_df(
        spark,
        "drawn timestamp_ntz",
        [(parse_timestamp("03-10 02:30"),), (parse_timestamp("03-09 21:30"),)],
    )
    assert_rows(
        filter_rows(df, "drawn", "==", parse_timestamp("03-10 02:30")),
        [(parse_timestamp("03-10 02:30"),)],
    )


def test_filter_is_pushed_down_to_file_scan(features):
    assert "GreaterThanOrEqual(age,57)" in plan_of(
        filter_rows(features, "age", ">=", 57.9)
    )


def test_json_parsing_is_strict_and_preserves_numeric_literals():
    assert [
        parse_strict_json(text)
        for text in ("NaN", "'a'", "[1,]", '"\\ud800"', "[" * 100_000, None)
    ] == [None] * 6
    assert [str(parse_strict_json(text)) for text in ("1.50", "1e2", "-0")] == [
        "1.50",
        "1e2",
        "-0",
    ]
    assert parse_strict_json("1e" + "9" * 30) == math.inf


def test_filters_can_span_multiple_batches_and_scans(spark, people, monkeypatch):
    monkeypatch.setattr(saved_filters, "FILTERS_PER_SCAN", 2)
    monkeypatch.setattr(saved_filters, "FILTERS_PER_BATCH", 3)
    id_filters = [(id_, "id", "==", str(id_)) for id_ in range(6)]
    requests_df = create_df(
        spark, "filter_requests", [*id_filters, (6, "ward", "==", "1")]
    )
    batches = list(validate_filters(people, requests_df))
    assert [(len(batch.accepted), len(batch.rejected)) for batch in batches] == [
        (3, 0),
        (3, 0),
        (0, 1),
    ]
    matches_df = materialize_union(
        spark, (batch.matches(people).select("filter_id", "id") for batch in batches)
    )
    assert_rows(matches_df, [(id_, id_) for id_ in range(1, 6)])


class JsonNumber(str):
    """A JSON number stored as its original text."""


def reference_filter(column, comparison, value_json):
    """Return a filter's validation status and its predicate on a column value (None if rejected)."""
    try:
        value = json.loads(
            value_json or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except ValueError:
        value = None
    dtype = FEATURE_SCHEMA.get(column)
    if dtype is None:
        return "unknown_column", None
    cast = {"bigint": Fraction, "double": float, "string": str, "boolean": bool}[dtype]
    if comparison == "in":
        if not isinstance(value, list):
            return "not_a_list", None
        members = [member for member in value if member is not None]
        if any(
            type(member) is not {"string": str, "boolean": bool}.get(dtype, JsonNumber)
            for member in members
        ):
            return "filter_failed", None
        return "ok", set(map(cast, members)).__contains__
    if not isinstance(value, str | bool):
        return "bad_value", None
    if type(value) is str and dtype in ("bigint", "double"):
        pattern = (
            r"[+-]?\d+"
            if dtype == "bigint"
            else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        )
        if not re.fullmatch(pattern, value.strip(" "), re.ASCII) or math.isinf(
            float(value)
        ):
            return "bad_value", None
    if dtype == "boolean":
        value = (
            value.lower() in ("true", "1", "yes")
            if type(value) is str
            else float(value) != 0
        )
    value = math.trunc(cast(value)) if dtype == "bigint" else cast(value)
    if comparison == "contains":
        try:
            return (
                ("ok", re.compile(value).search)
                if dtype == "string"
                else ("needs_string", None)
            )
        except re.error:
            return "filter_failed", None
    if comparison not in COMPARISON_OPERATORS:
        return "unknown_operator", None
    return "ok", lambda column_value: COMPARISON_OPERATORS[comparison](
        column_value, value
    )


@pytest.fixture(scope="module")
def brute_force(data_dir, features):
    """Return the expected status and matching records for each saved filter."""
    records, results = collect_records(features), {}
    for filter_id, column, comparison, value_json in map(
        dict.values, read_records(data_dir, "filter_requests")
    ):
        status, predicate = reference_filter(column, comparison, value_json)
        non_null_rows = [row for row in records if row.get(column) is not None]
        results[filter_id] = status, [
            row for row in non_null_rows if predicate and predicate(row[column])
        ]
    assert len(Counter(status for status, _ in results.values())) == 7
    return results


def test_saved_filters_are_validated(spark, data_dir, brute_force):
    expected = [
        (id_, status, len(rows) if status == "ok" else None)
        for id_, (status, rows) in brute_force.items()
    ]
    assert_rows(filter_request_validation(spark, data_dir), expected)


def test_saved_filter_results_are_returned_and_written(
    spark, data_dir, features, brute_force, tmp_path
):
    matches = [(id_, row) for id_, (_, rows) in brute_force.items() for row in rows]
    assert_rows(
        filter_request_answers(spark, data_dir, str(tmp_path)),
        [(id_, row[STAY_ID]) for id_, row in matches],
    )
    output_df = read_json(
        spark,
        str(tmp_path),
        f"call_id bigint, status string, records array<{features.schema.simpleString()}>",
    )
    assert_rows(
        output_df.selectExpr("inline(records)", "call_id"),
        [(*row.values(), id_) for id_, row in matches],
    )
    expected_empty = [
        (id_, "empty")
        for id_, (status, rows) in brute_force.items()
        if status == "ok" and not rows
    ]
    assert expected_empty
    assert_rows(output_df.filter("size(records) = 0").drop("records"), expected_empty)


def test_requests_are_served_from_stored_features_without_source_tables(
    spark, data_dir, features, brute_force, tmp_path
):
    for name in ("filter_requests", "prediction_requests"):
        shutil.copy(f"{data_dir}/{name}.parquet", tmp_path)
    features_path = str(tmp_path / "features")
    null_row = [None] * len(features.columns)
    with pytest.raises(FileNotFoundError):
        published_table_answers(spark, str(tmp_path), features=features_path)
    StoredTable(spark, features_path).replace(features)

    records_by_stay = {row[STAY_ID]: [row] for row in features.toArrow().to_pylist()}
    results = {("filter", id_): result for id_, result in brute_force.items()}
    results |= {
        ("lookup", row["request_id"]): ("ok", records_by_stay.get(row[STAY_ID], []))
        for row in read_records(data_dir, "prediction_requests")
    }
    expected = [
        (*key, "ok", *row.values())
        for key, (_, rows) in results.items()
        for row in rows
    ]
    expected += [
        (*key, "empty" if status == "ok" else status, *null_row)
        for key, (status, rows) in results.items()
        if not rows
    ]
    assert_rows(
        published_table_answers(spark, str(tmp_path), features=features_path), expected
    )
    for job in (cohort_lookup, stay_lookup_json, filter_request_validation):
        assert_rows(
            job(spark, str(tmp_path), features=features_path),
            job(spark, data_dir).collect(),
        )


def test_cohort_outcomes(spark, data_dir, brute_force):
    def summarize_outcomes(rows):
        expired_flags = [row["expired"] for row in rows]
        los_days = [
            row["actualiculos"] for row in rows if row["actualiculos"] is not None
        ]
        return (
            len(rows),
            sum(expired_flags),
            fmean(expired_flags) if rows else None,
            fmean(los_days) if los_days else None,
        )

    expected = [
        (id_, *summarize_outcomes(rows))
        for id_, (status, rows) in brute_force.items()
        if status == "ok"
    ]
    assert_rows(filter_cohort_outcomes(spark, data_dir), expected)
