"""Tests for prediction refresh, incremental scoring, claim verification and drift. The replies are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, randn

from tests.support import (
    RecordingModel,
    assert_rows,
    parse_timestamp,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from wardline.models import offline
from wardline.models.calls import Briefed
from wardline.plans.payloads_sql import PAYLOAD_RECORDS
from wardline.plans.trust import (
    verify_claims,
    compute_feature_drift,
    site_feature_drift,
)
from wardline.plans.upkeep import IncrementalScorer, refresh_predictions
from wardline.schema import STAY_ID
from wardline.sources.stored import StoredTable


def make_reply(reply_id, stay_id, fields):
    return (
        reply_id,
        1,
        stay_id,
        "m",
        f'{{"patient_id": 0, {fields}}}',
        parse_timestamp("01-01 00:00"),
    )


def test_only_stale_predictions_are_refreshed(spark, tmp_path):
    model = RecordingModel(offline.MORTALITY_RULE_MODEL, tmp_path / "calls")
    store_path = str(tmp_path / "store")

    def make_stays(has_lactate, expired):
        return create_df(
            spark,
            f"{STAY_ID} bigint, age bigint, has_lactate boolean, expired boolean",
            [(1, 80, has_lactate, expired), (2, 80, False, expired)],
        )

    refresh_predictions(make_stays(False, False), model, store_path)
    refresh_predictions(make_stays(True, True), model, store_path)
    refresh_predictions(
        make_stays(True, True), Briefed(model, params={"min_checks": 1}), store_path
    )
    history_df = refresh_predictions(make_stays(True, True), model, store_path)
    expected = [
        (1, 1, "SURVIVED", False),
        (2, 1, "SURVIVED", False),
        (1, 2, "EXPIRED", True),
        (1, 3, "EXPIRED", False),
        (2, 3, "EXPIRED", True),
    ]
    assert_rows(history_df.select(STAY_ID, "run", "predicted", "flipped"), expected)
    assert len(model.calls()) == len(expected)
    assert_rows(
        StoredTable(spark, f"{store_path}/current").read().select(STAY_ID, "predicted"),
        [(1, "EXPIRED"), (2, "SURVIVED")],
    )


def test_superseded_outcome_triggers_rescoring_even_after_failed_write(
    spark, tmp_path, monkeypatch
):
    scorer = IncrementalScorer(spark, str(tmp_path))
    replies = [
        make_reply(reply_id, stay_id, '"prediction": "EXPIRED"')
        for reply_id, stay_id in enumerate([1, 1, 2, 404])
    ]
    scorer.admit(
        create_df(spark, "model_replies", replies * 2),
        create_df(spark, f"{STAY_ID} bigint", [(1,), (2,)]),
    )
    scorer.merge_outcomes(
        create_df(
            spark, "apache_result", [(5, 1, None, None), (6, 404, "EXPIRED", None)]
        ),
        1,
    )

    second_delivery_df = create_df(
        spark, "apache_result", [(4, 1, "Expired", None), (7, 1, "ALIVE", None)]
    )
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(scorer.verdicts, "write", None)
        scorer.merge_outcomes(second_delivery_df, 2)
    assert scorer.merge_outcomes(second_delivery_df, 2) and not scorer.merge_outcomes(
        second_delivery_df, 2
    )
    assert_rows(
        scorer.standings.read(), [(1, "m", 1, 2, 0, 0, 0.0), (2, "m", 1, 2, 2, 2, 1.0)]
    )


def test_claims_are_checked_against_the_record(spark):
    records_df = create_df(
        spark, f"{STAY_ID} bigint, pulse double", [(1, 90.0), (2, 130.0), (3, None)]
    )
    key_factors_json = '"key_factors": ["PEAK pulse ≥ 130!", "peak pulse ≥ 130"]'
    replies = [
        *(
            make_reply(stay_id, stay_id, key_factors_json)
            for stay_id in (1, 1, 2, 3, 4)
        ),
        make_reply(5, 1, '"key_factors": ["peak  pulse ≥ 130"]'),
    ]
    checked_df = verify_claims(
        create_df(spark, "model_replies", replies),
        records_df,
        {"peak pulse ≥ 130": ("pulse", ">=", 130)},
    )
    assert_rows(
        checked_df.select("reply_id", "value", "holds"),
        [(1, "90.0", False), (2, "130.0", True), (3, None, None), (4, None, None)],
    )


def exact_ks_distance(sample_a, sample_b) -> float:
    pooled_values = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(values), pooled_values, side="right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_site_drift_matches_exact_ks_distance(spark, data_dir, features):
    other_site_pdf = (
        run_sql(PAYLOAD_RECORDS, data_dir)
        .to_pandas(integer_object_nulls=True)
        .dropna(subset=STAY_ID)
    )
    sites = features.toPandas(), other_site_pdf.sort_values(
        ["payload_id", "position"], ascending=[False, True]
    ).drop_duplicates(STAY_ID)
    drift = collect_sorted_rows(site_feature_drift(spark, data_dir))
    assert len(drift) == 17
    for name, *counts, distance in drift:
        assert counts == [
            count
            for site in sites
            for count in (site[name].notna().sum(), site[name].isna().sum())
        ]
        assert distance == pytest.approx(
            exact_ks_distance(*(site[name].dropna().astype(float) for site in sites)),
            abs=0.002,
        )


def test_drift_handles_high_cardinality_and_all_null_columns(spark):
    reference_df = spark.range(200_000).select(randn(1).alias("x"), lit(1).alias("y"))
    comparison_df = spark.range(90_000).select(
        (randn(2) * 1.3 + 0.1).alias("x"), lit(None).cast("int").alias("y")
    )
    x, y = collect_sorted_rows(
        compute_feature_drift(reference_df, comparison_df, ["x", "y"])
    )
    assert x[-1] == pytest.approx(
        exact_ks_distance(
            *(df.toArrow()["x"].to_numpy() for df in (reference_df, comparison_df))
        ),
        abs=0.002,
    )
    assert y == ("y", 200_000, 0, 0, 90_000, None)
