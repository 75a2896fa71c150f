"""Tests for prediction runs: model inputs, failure handling, interruption and resumption.

The model replies in this file are synthetic test data.
"""

import csv
import io
import json
import os

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.support import (
    RecordingModel,
    assert_rows,
    create_df,
    collect_records,
    collect_sorted_rows,
)
from wardline.models import offline
from wardline.models.calls import Briefed
from wardline.models.identity import identity
from wardline.operators.retries import make_model_attempt, retry_until_valid
from wardline.operators.stages import Stage
from wardline.plans.prediction import (
    INSTRUCTION,
    predict_from_payloads,
    prediction_prompts,
    run_payload_predictions,
    run_predictions,
    with_context,
)
from wardline.plans.replies import reply_defect_audit
from wardline.schema import OUTCOME_COLUMNS, STAY_ID
from wardline.sources.stored import StoredTable
from wardline.sources.versions import VersionLog


@pytest.fixture
def requests(spark):
    rows = [(1, 1), (1, 1), (2, 2), (3, 3), (4, 404), (5, None), (6, 1)]
    return create_df(spark, f"request_id bigint, {STAY_ID} bigint", rows)


@pytest.fixture
def model(tmp_path):
    return RecordingModel(offline.MORTALITY_RULE_MODEL, tmp_path / "calls")


def test_prompts_round_trip_records_without_outcome_columns(spark, data_dir, features):
    records = {
        record[STAY_ID]: record
        for record in collect_records(features.drop(*OUTCOME_COLUMNS))
    }
    prompts = collect_sorted_rows(prediction_prompts(spark, data_dir))
    assert len(prompts) == len(records)
    for stay_id, header, empty_field_count, prompt in prompts:
        record, prefix = records[stay_id], f"{INSTRUCTION}\n\n{header}\n"
        assert (
            header == ",".join(record)
            and prompt.startswith(prefix)
            and prompt.endswith("\n")
        )
        (fields,) = csv.reader(io.StringIO(prompt.removeprefix(prefix), newline=""))
        parsers = [str if name == "gender" else json.loads for name in record]
        parsed_values = [
            parse(field) if field else None
            for parse, field in zip(parsers, fields, strict=True)
        ]
        assert parsed_values == list(
            record.values()
        ) and empty_field_count == parsed_values.count(None)


def test_outcomes_do_not_leak_into_context(requests, features):
    altered_df = features.withColumns(
        dict(zip(OUTCOME_COLUMNS, map(lit, ["x", 9.9, True])))
    )
    before_df, after_df = (
        with_context(requests, df).drop("actual") for df in (features, altered_df)
    )
    assert_rows(after_df, collect_sorted_rows(before_df))


def test_run_requires_stay_id_column(requests, features, model, tmp_path):
    with pytest.raises(ValueError, match=STAY_ID):
        run_predictions(requests, features.drop(STAY_ID), model, str(tmp_path / "out"))


def test_reruns_process_only_pending_requests(requests, features, model, tmp_path):
    for requests_df in (requests.filter("request_id < 3"), requests, requests):
        scored_df = run_predictions(requests_df, features, model, str(tmp_path / "out"))
    assert_rows(
        scored_df.select("request_id", "run"),
        [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 2)],
    )
    assert len(model.calls()) == 4
    for call in model.calls():
        assert call["mission"] and call["params"] == {"max_tokens": 1_000}
        assert not any(name in call["prompt"] for name in (*OUTCOME_COLUMNS, "actual"))


def test_changing_model_prompt_or_record_invalidates_saved_replies(
    requests, features, model, tmp_path
):
    def predict(model_fn, features_df=features):
        scored_df = run_predictions(
            requests.filter("request_id = 1"),
            features_df,
            model_fn,
            str(tmp_path / "out"),
        )
        return tuple(scored_df.select("predicted", "run").first())

    assert predict(model) == predict(model) == ("EXPIRED", 1)
    assert predict(lambda *_: '{"patient_id": 1, "prediction": "SURVIVED"}') == (
        "SURVIVED",
        3,
    )
    assert predict(lambda *_: '{"patient_id": 1, "prediction": "EXPIRED"}') == (
        "EXPIRED",
        4,
    )
    assert predict(Briefed(model, "Guess.", "Oracle", {"seed": 1})) == ("EXPIRED", 5)
    assert predict(
        Briefed(model, "Guess.", "Oracle", {"seed": 1}),
        features.drop("age", "has_lactate"),
    ) == ("SURVIVED", 6)
    last_call = model.calls()[-1]
    assert (last_call["prompt"][:8], last_call["mission"], last_call["params"]) == (
        "Guess.\n\n",
        "Oracle",
        {"max_tokens": 1_000, "seed": 1},
    )


def test_interrupted_run_loses_only_uncommitted_batch(
    spark, features, model, tmp_path, monkeypatch
):
    requests_df = spark.range(40).select(
        col("id").alias("request_id"), lit(1).cast("bigint").alias(STAY_ID)
    )
    original_commit = VersionLog.commit

    def interrupt_second_commit(log, version, label):
        if version.number == 2:
            raise KeyboardInterrupt
        original_commit(log, version, label)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionLog, "commit", interrupt_second_commit)
        run_predictions(requests_df, features, model, str(tmp_path / "out"), commits=2)
    scored_df = run_predictions(requests_df, features, model, str(tmp_path / "out"))
    reprocessed_count = scored_df.filter("run = 2").count()
    assert (
        scored_df.count() == 40
        and 0 < reprocessed_count < 40
        and len(model.calls()) == 40 + reprocessed_count
    )


def test_worker_crash_does_not_drop_or_duplicate_replies(requests, features, tmp_path):
    def crash_on_first_attempt(prompt, mission, params):
        if "\n3," in prompt and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            os._exit(1)
        return offline.MORTALITY_RULE_MODEL(prompt, mission, params)

    recovered_df = run_predictions(
        requests, features, crash_on_first_attempt, str(tmp_path / "disturbed")
    )
    baseline_df = run_predictions(
        requests, features, offline.MORTALITY_RULE_MODEL, str(tmp_path / "calm")
    )
    assert (tmp_path / "died").exists()
    assert_rows(recovered_df, collect_sorted_rows(baseline_df))


def test_failed_call_is_isolated_and_can_be_retried(
    spark, requests, features, model, tmp_path
):
    def flaky_model(prompt, mission, params):
        if "\n2," in prompt:
            raise ConnectionError("lost")
        return (
            "I would rather not say."
            if "\n3," in prompt
            else offline.MORTALITY_RULE_MODEL(prompt, mission, params)
        )

    flaky_model.identity = identity(model)
    output_path = str(tmp_path / "out")
    requests_df = requests.filter("request_id <= 3")
    first_run_df = run_predictions(requests_df, features, flaky_model, output_path)
    assert_rows(
        first_run_df.select("request_id", "predicted"),
        [(1, "EXPIRED"), (2, "UNKNOWN"), (3, "UNKNOWN")],
    )
    errors_df = (
        StoredTable(spark, f"{output_path}/replies")
        .read()
        .select("request_id", "reply_error")
        .dropna()
    )
    assert_rows(errors_df, [(2, "ConnectionError: lost")])

    retried_df = run_predictions(
        requests_df, features, model, output_path, retry_failed=True
    )
    assert_rows(
        retried_df.select("request_id", "predicted"),
        [(1, "EXPIRED"), (2, "SURVIVED"), (3, "UNKNOWN")],
    )
    assert len(model.calls()) == 1


def test_model_receives_only_cleaned_payloads(spark, model):
    valid_json = '[{"patientunitstayid": 8}, {"patientunitstayid": 7, "age": 80, "has_lactate": true, "expired": true}]'
    payloads_df = create_df(
        spark,
        "record_payloads",
        [(1, 7, valid_json), (2, 7, valid_json[:-2]), (3, 9, valid_json)],
    )
    scored_df = predict_from_payloads(payloads_df, model).select(
        "payload", "predicted", "actual"
    )
    unknown = ("UNKNOWN", "UNKNOWN")
    assert_rows(
        scored_df,
        [
            (valid_json, "EXPIRED", "EXPIRED"),
            (valid_json[:-2], *unknown),
            (valid_json, *unknown),
        ],
    )
    assert [call["prompt"] for call in model.calls()] == [
        f"{INSTRUCTION}\n\n{STAY_ID},age,has_lactate\n7,80,true\n"
    ]

    rejected_df = predict_from_payloads(
        payloads_df, model, clean=lambda record: lit(None).cast("string")
    )
    assert_rows(rejected_df.select("predicted").distinct(), [("UNKNOWN",)])
    assert len(model.calls()) == 1


def test_payload_predictions_are_saved_and_read_without_further_calls(spark, tmp_path):
    model = RecordingModel(
        offline.RuleBasedMortalityModel(needs_age=True), tmp_path / "calls"
    )
    payloads = [
        '{"patientunitstayid": 7, "age": 80, "expired": false}',
        '{"patientunitstayid": 7, "age": "", "expired": true}',
        "[]",
    ]
    scored_df = run_payload_predictions(
        create_df(
            spark,
            "record_payloads",
            [(n, 7, payload) for n, payload in enumerate(payloads)],
        ),
        model,
        str(tmp_path / "out"),
    )
    expected = [
        (0, 7, "answered", "SURVIVED", ["age"], "SURVIVED", True),
        (1, 7, "failed", "UNKNOWN", [], "EXPIRED", False),
        (2, 7, "no_record", "UNKNOWN", [], "UNKNOWN", True),
    ]
    assert_rows(scored_df.drop("reply"), expected)
    errors_df = (
        StoredTable(spark, str(tmp_path / "out/replies"))
        .read()
        .select("reply_error")
        .dropna()
    )
    assert collect_sorted_rows(errors_df) == [("ValueError: the record has no age",)]
    assert scored_df.count() == 3 and len(model.calls()) == 2


def test_retries_only_unresolved_prompts(spark, tmp_path):
    recorder = RecordingModel(None, tmp_path / "calls")

    def succeed_on_nth_attempt(prompt, mission, params):
        attempt_count = sum(call["prompt"] == prompt for call in recorder.calls())
        return (
            '{"patient_id": 1, "prediction": "EXPIRED"}'
            if attempt_count == int(prompt)
            else "Pardon?"
        )

    model = RecordingModel(succeed_on_nth_attempt, recorder.log)
    prompts_df = create_df(
        spark, "id bigint, text string", [(n, str(n)) for n in (1, 2, 3, 4)]
    )
    result = retry_until_valid(
        prompts_df, ["id"], make_model_attempt(Stage("answer", model, "text"))
    )
    expected = [
        (1, 1, "EXPIRED"),
        (2, 2, "EXPIRED"),
        (3, 3, "EXPIRED"),
        (4, 3, "UNKNOWN"),
    ]
    assert_rows(result.answers.select("id", "attempts", "predicted"), expected)
    assert result.unresolved == [3, 2, 1] and len(model.calls()) == 9


def test_invalid_replies_are_quarantined_with_raw_text(spark, data_dir, tmp_path):
    audit_df = reply_defect_audit(spark, data_dir, str(tmp_path)).filter(
        "verdict != 'ok'"
    )
    quarantined_df = StoredTable(spark, str(tmp_path)).read()
    assert_rows(
        quarantined_df.groupBy("model", "verdict").count(),
        collect_sorted_rows(audit_df.drop("first_reply_id")),
    )
    assert quarantined_df.filter("reply IS NULL AND verdict != 'empty'").isEmpty()
