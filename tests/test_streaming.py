"""Streaming job tests, with restarts between batches and crashes between a batch's write and its commit.

All rows, replies and payloads are synthetic.
"""

from functools import partial

import pytest
from pyspark.sql.functions import substring_index

from tests.support import (
    RecordingModel,
    assert_rows,
    parse_timestamp,
    create_df,
    read_records,
    collect_sorted_rows,
)
from wardline.models import offline
from wardline.schema import OUTCOME_COLUMNS, STAY_ID
from wardline.sources.stored import StoredTable
from wardline.sources.tables import load_tables
from wardline.streaming.measurements import (
    keep_features_live,
    summarize_vitals,
    track_labs,
)
from wardline.streaming.nutrition import serve_meal_plans
from wardline.streaming.payloads import take_in_payloads
from wardline.streaming.predictions import match_replies, score_daily, serve_predictions
from wardline.streaming.runtime import read_stream


class StreamHarness:
    """Writes batches to a landing directory and runs the job to completion after each write."""

    def __init__(self, spark, base_dir, start):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"
        self.start = start

    def send(self, **batches):
        for name, rows in batches.items():
            create_df(self.spark, name, rows).coalesce(1).write.parquet(
                str(self.landing / name), mode="append"
            )
        streams = [
            read_stream(self.spark, str(self.landing / name), name) for name in batches
        ]
        return self.start(*streams, output=str(self.output)).wait().read()

    def crash_after_writing_first_batch(self):
        """Delete the checkpoint commit files for batch 0 so that it is replayed on restart."""
        commit_files = list(self.output.rglob("_checkpoint/commits/*0*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_live_feature_table_matches_full_build(spark, data_dir, features, feed):
    job = feed(
        partial(keep_features_live, tables=load_tables(spark, data_dir), name="live")
    )
    labs, vitals = (
        [tuple(row.values()) for row in read_records(data_dir, name)]
        for name in ("labs", "vitals")
    )
    job.send(labs=labs[::2], vitals=vitals[5_000:])
    job.crash_after_writing_first_batch()
    assert_rows(
        job.send(labs=labs[1::2], vitals=vitals[:5_000]),
        collect_sorted_rows(features),
        tolerance=0,
    )
    assert_rows(spark.table("live"), collect_sorted_rows(features), tolerance=0)


def test_lab_flags_stay_true_and_late_rows_are_counted(feed):
    job = feed(track_labs)
    now = parse_timestamp("03-01 00:00")
    job.send(
        labs=[
            (1, 1, "WBC", 1.0, now, now),
            (2, 2, None, 1.0, None, now),
            (3, None, "wbc", 1.0, now, now),
        ]
    )
    job.crash_after_writing_first_batch()
    lab_summary_df = job.send(
        labs=[(4, 1, "lactate", 1.0, parse_timestamp("01-01 00:00"), now)] * 2
    )
    assert_rows(
        lab_summary_df,
        [(1, 3, True, False, True, False, False, now), (2, 1, *[False] * 5, None)],
    )


def test_vitals_windows(spark, feed):
    def make_reading(vitalid, stay_id, heart_rate, observed_at, received_at):
        return (
            vitalid,
            stay_id,
            heart_rate,
            None,
            None,
            observed_at and parse_timestamp(observed_at),
            parse_timestamp(received_at),
        )

    duplicate_reading = make_reading(1, 1, "60", "03-10 02:30", "03-10 02:40")
    job = feed(summarize_vitals)
    job.send(
        vitals=[
            duplicate_reading,
            make_reading(2, 1, "100", "03-20 06:00", "03-10 02:40"),
        ]
    )
    job.crash_after_writing_first_batch()
    job.send(
        vitals=[
            duplicate_reading,
            make_reading(3, None, "1", "03-10 03:00", "03-10 03:00"),
            make_reading(4, 1, "1", None, "03-10 03:00"),
            make_reading(5, 2, "junk", "03-11 05:00", "03-11 05:00"),
        ]
    )
    windows_df = job.send(
        vitals=[
            duplicate_reading,
            make_reading(3, None, "1", "03-10 03:00", "03-10 03:00"),
            make_reading(6, 1, "71", "03-10 05:00", "03-11 05:00"),
            make_reading(7, 1, "1", "03-10 05:00", "03-11 05:00:01"),
            make_reading(8, 1, "110", "03-20 11:59", "03-20 12:00"),
        ]
    )
    assert_rows(
        windows_df.select(STAY_ID, "window_start", "readings", "heartrate_mean"),
        [
            (1, parse_timestamp("03-10 00:00"), 2, 65.5),
            (1, parse_timestamp("03-20 06:00"), 2, 105.0),
            (2, parse_timestamp("03-11 00:00"), 1, None),
        ],
    )
    quarantined_df = (
        StoredTable(spark, str(job.output / "set_aside"))
        .read()
        .select("vitalid", "reason")
    )
    assert_rows(quarantined_df, [(3, "no_stay"), (4, "no_time"), (7, "late")])


def test_each_vitals_batch_is_scanned_once_regardless_of_duplicates(spark, tmp_path):
    def make_readings(*ids, stay_id=1):
        return [
            (
                vitalid,
                stay_id,
                "60",
                None,
                None,
                parse_timestamp("03-10 02:30"),
                parse_timestamp("03-10 02:40"),
            )
            for vitalid in ids
        ]

    null_id_rows = [(None, 2, "70", None, None, parse_timestamp("03-10 02:30"), None)]
    batches = [
        make_readings(1, 3, 3, 5) + make_readings(6, stay_id=None) + null_id_rows,
        make_readings(7, 8),
        [],
        make_readings(1, 8),
        make_readings(0, 2, 3, 4, 9, 10, 11, 12)
        + make_readings(6, stay_id=None)
        + 2 * null_id_rows,
    ]
    stream = read_stream(spark, str(tmp_path / "landing" / "*"), "vitals")
    input_row_counts = []
    for batch_index, rows in enumerate(batches):
        create_df(spark, "vitals", rows).coalesce(1).write.parquet(
            str(tmp_path / "landing" / str(batch_index))
        )
        job = summarize_vitals(stream, str(tmp_path / "out")).wait()
        input_row_counts.append(
            sum(progress.numInputRows for progress in job.query.recentProgress)
        )

    assert_rows(job.read().select(STAY_ID, "readings"), [(1, 12), (2, 2)])
    assert_rows(
        StoredTable(spark, str(tmp_path / "out" / "set_aside"))
        .read()
        .select("vitalid"),
        [(6,)],
    )
    assert input_row_counts == list(map(len, batches))


def test_each_request_is_answered_once(features, feed, tmp_path):
    model = RecordingModel(offline.MORTALITY_RULE_MODEL, tmp_path / "calls")
    now = parse_timestamp("03-01 00:00")
    job = feed(partial(serve_predictions, features=features, model=model))
    job.send(prediction_requests=[(1, 1, 1, now), (1, 1, 1, now), (2, 1, None, now)])
    job.crash_after_writing_first_batch()
    predictions_df = job.send(
        prediction_requests=[
            (1, 1, 1, now),
            (3, 1, 2, parse_timestamp("01-01 00:00")),
            (4, 1, 404, now),
        ]
    )
    assert_rows(
        predictions_df.select("request_id", "predicted", "key_factors"),
        [
            (1, "EXPIRED", "age, has_lactate, heartrate_max"),
            (2, "UNKNOWN", ""),
            (3, "SURVIVED", ""),
            (4, "UNKNOWN", ""),
        ],
    )
    assert len(model.calls()) == 2
    assert not any(
        name in call["prompt"] for call in model.calls() for name in OUTCOME_COLUMNS
    )


def test_daily_scores_count_each_reply_once(features, feed):
    correct_reply = (
        1,
        1,
        1,
        "m",
        '{"patient_id": 1, "prediction": "EXPIRED"}',
        parse_timestamp("01-01 23:59"),
    )
    job = feed(partial(score_daily, records=features))
    job.send(
        model_replies=[
            correct_reply,
            (2, 2, 404, "m", "No idea.", parse_timestamp("04-01 00:00")),
        ]
    )
    job.crash_after_writing_first_batch()
    daily_scores_df = job.send(
        model_replies=[
            correct_reply,
            (3, 3, 2, "m", None, parse_timestamp("01-01 00:00")),
        ]
    )
    assert_rows(
        daily_scores_df,
        [
            ("m", parse_timestamp("01-01").date(), 2, 1, 2, 1, 0.5),
            ("m", parse_timestamp("04-01").date(), 1, 1, 0, 0, None),
        ],
    )


def request(request_id, time):
    return request_id, 1, 1, parse_timestamp(f"03-10 {time}")


def make_reply(reply_id, request_id, time):
    return reply_id, request_id, 1, "m", None, parse_timestamp(f"03-10 {time}")


def test_every_request_is_matched_or_timed_out_despite_late_data(feed):
    job = feed(match_replies)
    timed_out = (None, None, None, True)
    initial_df = job.send(
        prediction_requests=[request(id_, "01:55") for id_ in (1, 1, 2, 3)],
        model_replies=[
            make_reply(1, 3, "01:54:59"),
            make_reply(9, 1, "01:55:01.5"),
            make_reply(3, 404, "01:55:01.5"),
        ],
    )
    assert_rows(initial_df, [(1, 9, "m", 1.5, False), (2, *timed_out), (3, *timed_out)])
    job.crash_after_writing_first_batch()
    job.send(
        prediction_requests=[request(1, "01:55"), request(4, "09:00")],
        model_replies=[
            make_reply(2, 1, "01:55:01.5"),
            make_reply(5, 3, "02:05:00.000001"),
            make_reply(6, 4, "09:00"),
        ],
    )
    final_df = job.send(
        prediction_requests=[request(404, "01:55"), request(5, "23:00")],
        model_replies=[make_reply(4, 2, "02:05")],
    )
    answered = [
        (1, 2, "m", 1.5, False),
        (2, 4, "m", 600.0, False),
        (4, 6, "m", 0.0, False),
        (404, 3, "m", 1.5, False),
    ]
    assert_rows(final_df, [*answered, (3, *timed_out), (5, *timed_out)])


def test_running_job_keeps_requests_pending_until_timeout(spark, tmp_path):
    rows_by_table = {
        "prediction_requests": [request(1, "01:00"), request(2, "01:05")],
        "model_replies": [make_reply(1, 9, "01:11")],
    }
    for name, rows in rows_by_table.items():
        create_df(spark, name, rows).write.parquet(str(tmp_path / name))
    job = match_replies(
        *(read_stream(spark, str(tmp_path / name), name) for name in rows_by_table),
        str(tmp_path / "out"),
        "1 second",
    )
    job.query.processAllAvailable()
    job.query.stop()
    assert_rows(job.read().select("request_id", "timed_out"), [(1, True), (2, None)])


def test_upsert_keeps_entire_latest_record_regardless_of_arrival_order(spark, feed):
    job = feed(take_in_payloads)
    newer_payload = '[{"patientunitstayid": 1, "age": 50}, {"patientunitstayid": 1}, {"patientunitstayid": 2, "age": 60}]'
    job.send(record_payloads=[(5, 1, newer_payload), (6, 1, "Error: closed")])
    job.crash_after_writing_first_batch()
    records_df = job.send(
        record_payloads=[
            (4, 1, '{"patientunitstayid": 1, "age": 1}'),
            (7, 2, '{"patientunitstayid": 2}'),
            (8, 3, "{}"),
        ]
    )
    assert_rows(
        records_df.select(STAY_ID, "age", "payload_id"), [(1, 50, 5), (2, None, 7)]
    )
    assert_rows(
        StoredTable(spark, str(job.output / "set_aside")).read(),
        [(6, 1, "Error: closed")],
    )


def test_each_note_is_either_planned_or_quarantined(spark, feed):
    job = feed(partial(serve_meal_plans, assessor=offline.TEXT, planner=offline.TEXT))
    job.send(case_notes=[(1, "likes soup"), (2, None)])
    job.crash_after_writing_first_batch()
    meal_plans_df = job.send(case_notes=[(3, "x" * 9_000), (4, "")])
    assert_rows(
        meal_plans_df.select("id", "assessment"),
        [(1, "soup likes case. this Assess"), (4, "case. this Assess")],
    )
    quarantined_df = spark.read.parquet(str(job.output)).filter("status = 'set_aside'")
    reasons_df = quarantined_df.select("id", substring_index("reason", ":", 1))
    assert_rows(reasons_df, [(2, "the note has no text"), (3, "assessment failed")])
