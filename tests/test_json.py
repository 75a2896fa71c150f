"""Tests that reply and payload parsing exactly matches a strict JSON parser.

All replies and payloads here, including the malformed ones, are synthetic test data.
"""

import csv
import io
import json
import math
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull

from tests.awkward_rows import PAYLOAD_TEXTS, REPLY_TEXTS
from tests.support import (
    assert_rows,
    create_df,
    plan_of,
    read_records,
    collect_records,
    collect_sorted_rows,
)
from wardline.operators.payloads import explode_records, classify_payloads
from wardline.operators.replies import is_valid_prediction, parse_responses
from wardline.plans.payloads import payload_leak_free_context
from wardline.recipes.texts import response_contexts
from wardline.schema import OUTCOME_COLUMNS

FIELD_TYPES = {
    "age": "bigint",
    "heartrate_max": "double",
    "gender": "string",
    "expired": "boolean",
}


def parse_strict_json(text):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def reference_parse_records(text):
    document = parse_strict_json(text)
    items = document if isinstance(document, list) else [document]
    return items if all(isinstance(item, dict) for item in items) else []


def reference_cast(value, dtype):
    if dtype == "double":
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
    if dtype == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return value if type(value) is {"string": str, "boolean": bool}[dtype] else None


def fuzz_texts(texts, count):
    """Return ``texts`` plus ``count`` copies with up to two characters deleted, inserted or replaced."""
    rng = random.Random(1)
    originals = [text for text in texts if text]
    mutated = []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *"{}[]\",:'\\0-+.e \n\t\f/"])
                + text[index + rng.randint(0, 1) :]
            )
        mutated.append(text)
    return [*texts, *mutated]


def assert_records_match(spark, texts):
    payloads_df = create_df(spark, "id bigint, payload string", enumerate(texts))
    expected = [
        (
            payload_id,
            position,
            *(
                reference_cast(record.get(name), dtype)
                for name, dtype in FIELD_TYPES.items()
            ),
        )
        for payload_id, text in enumerate(texts)
        for position, record in enumerate(reference_parse_records(text), start=1)
    ]
    assert_rows(
        explode_records(payloads_df, FIELD_TYPES).drop("payload"), expected, tolerance=0
    )
    expected_counts = [
        (payload_id, len(reference_parse_records(text)))
        for payload_id, text in enumerate(texts)
    ]
    assert_rows(
        classify_payloads(payloads_df).select("id", "record_count"), expected_counts
    )


def test_fuzzed_payloads_match_reference(spark):
    assert_records_match(spark, fuzz_texts(PAYLOAD_TEXTS, 6_000))


SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | st.text()
RECORDS = st.dictionaries(
    st.sampled_from([*FIELD_TYPES, "Age", ""]), SCALARS | st.lists(SCALARS, max_size=2)
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORDS | st.lists(RECORDS, max_size=3), min_size=20, max_size=40))
def test_generated_payloads_match_reference(spark, documents):
    assert_records_match(spark, [json.dumps(document) for document in documents])


def test_fuzzed_replies_match_reference(spark):
    def reference_parse_reply(text):
        match = re.search(r'\{[^{}]*"patient_id"[^{}]*\}', text or "")
        document = parse_strict_json(match and match.group())
        if document is None:
            return False, "UNKNOWN", []
        factors = document.get("key_factors")
        string_factors = (
            [factor for factor in factors if isinstance(factor, str)]
            if isinstance(factors, list)
            else []
        )
        return (
            True,
            reference_cast(document.get("prediction", "UNKNOWN"), "string"),
            string_factors,
        )

    texts = fuzz_texts(REPLY_TEXTS, 6_000)
    parsed_df = parse_responses(
        create_df(spark, "id bigint, reply string", enumerate(texts))
    )
    expected = [
        (reply_id, *reference_parse_reply(text)) for reply_id, text in enumerate(texts)
    ]
    assert_rows(parsed_df.select("id", "parsed", "predicted", "key_factors"), expected)


def test_extracts_json_object_at_end_of_long_reply(spark):
    reply = "{" + "words " * 200_000 + REPLY_TEXTS[0]
    assert_rows(
        parse_responses(create_df(spark, "reply string", [(reply,)])).select(
            "predicted"
        ),
        [("EXPIRED",)],
    )


def test_prediction_filter_does_not_reparse_json(spark, data_dir):
    valid_df = parse_responses(
        spark.read.parquet(f"{data_dir}/model_replies.parquet")
    ).filter(is_valid_prediction())
    assert plan_of(valid_df.select("predicted", "key_factors")).count("from_json") == 1


def test_contexts_include_all_fields_except_outcomes(spark, data_dir):
    contexts = {
        row["payload_id"]: row
        for row in collect_records(payload_leak_free_context(spark, data_dir))
    }
    payloads = read_records(data_dir, "record_payloads")
    assert len(contexts) == len(payloads)
    for payload in payloads:
        records, actual = (
            reference_parse_records(payload["payload"]),
            contexts[payload["payload_id"]],
        )
        all_names = list(dict.fromkeys(name for record in records for name in record))
        expected_names = [name for name in all_names if name not in OUTCOME_COLUMNS]
        assert (actual["record_count"], actual["dropped"]) == (
            len(records),
            len(all_names) - len(expected_names),
        )
        if not records:
            assert actual["context"] is None and actual["field_names"] is None
            continue
        header, *lines = csv.reader(io.StringIO(actual["context"], newline=""))
        assert header == expected_names == actual["field_names"] and actual[
            "context"
        ].endswith("\n")
        for record, line in zip(records, lines, strict=True):
            for name, field in zip(expected_names, line, strict=True):
                value = record.get(name)
                assert (
                    field == (value or "")
                    if isinstance(value, str | None)
                    else json.loads(field) == value
                )


def test_cleaning_hook_matches_leak_free_contexts(spark, data_dir):
    expected_df = payload_leak_free_context(spark, data_dir).select(
        "payload_id", "context"
    )
    assert_rows(response_contexts(spark, data_dir), collect_sorted_rows(expected_df))


def test_keep_empty_preserves_payloads_without_records(spark):
    payloads_df = create_df(spark, "payload string", [("[]",), ('{"age": 3}',)])
    exploded_df = explode_records(payloads_df, FIELD_TYPES, keep_empty=True)
    assert_rows(
        exploded_df.select("payload", isnull("position"), "age"),
        [("[]", True, None), ('{"age": 3}', False, 3)],
    )


def test_truncated_reply_with_repeated_id_is_processed_in_linear_time(spark):
    # Synthetic reply from a model stuck in a repetition loop.
    truncated_df = create_df(
        spark, "reply string", [("{" + '"patient_id": 1, ' * 60_000,)]
    )
    start_time = time.monotonic()
    assert_rows(
        parse_responses(truncated_df).select("parsed", "predicted"),
        [(False, "UNKNOWN")],
    )
    assert time.monotonic() - start_time < 20
