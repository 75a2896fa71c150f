"""Tests for first-day features when the stays table is too large to broadcast. All rows are synthetic."""

import re

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    create_df,
    plan_of,
    write_tables,
)
from wardline.plans.timed_features import first_day_features
from wardline.plans.timed_features_sql import FIRST_DAY_FEATURES
from wardline.schema import STAY_ID
from wardline.session import default_settings
from wardline.sources.scratch import materialize


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_rows_after_first_day_are_filtered_before_shuffle(spark, data_dir, monkeypatch):
    plans = []

    def explain_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(
        "wardline.plans.timed_features.materialize", explain_and_materialize
    )
    first_day_features(spark, data_dir)
    bloom_filter_pattern = rf"Exchange .*\n(?:.*Project .*\n)?.*Filter .*might_contain\(.*{STAY_ID}.*observed_at"
    assert len(re.findall(bloom_filter_pattern, plans[-1])) == 2


@pytest.mark.parametrize("folder", ["data_dir", "empty_dir"])
@pytest.mark.parametrize("filter_bits", ["64", "1000000"])
def test_null_duplicate_and_boundary_rows_match_sql_for_any_bloom_filter_size(
    spark, request, folder, filter_bits
):
    data_dir = request.getfixturevalue(folder)
    with default_settings(
        spark, {"spark.sql.optimizer.runtime.bloomFilter.numBits": filter_bits}
    ):
        assert_matches_sql(
            first_day_features(spark, data_dir), FIRST_DAY_FEATURES, data_dir
        )


def test_stay_id_integer_type_may_differ_between_tables(spark, tmp_path):
    now = parse_timestamp("03-10 02:30")
    rows_by_table = {
        "patient": [(1, None, None, None, None)],
        "vitals": [(1, 1, "60", None, None, now, now)],
    }
    data_dir = write_tables(tmp_path, rows_by_table)
    labs_df = create_df(
        spark,
        f"{STAY_ID} int, labname string, observed_at timestamp_ntz",
        [(1, "wbc", now)],
    )
    labs_df.write.parquet(f"{data_dir}/labs.parquet", mode="overwrite")
    assert_rows(
        first_day_features(spark, data_dir).select(
            STAY_ID, "lab_count", "heartrate_max"
        ),
        [(1, 1, 60.0)],
    )
