"""Tests for numeric, string and timestamp column functions."""

import csv
import io
import math
import re
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, unix_seconds

from tests.support import assert_rows, parse_timestamp, create_df, collect_sorted_rows
from wardline.functions.csv_text import csv_line, csv_record
from wardline.functions.numbers import (
    finite,
    mean,
    parse_integer,
    parse_number,
    round_stably,
)
from wardline.functions.text import (
    contains_keyword,
    extract_labelled_value,
    preview,
    render_template,
    build_stage_prompt,
)
from wardline.functions.times import as_utc_timestamp, period_start, seconds_between


def assert_maps(spark, dtype, column_fn, cases):
    """Assert that ``column_fn`` maps each key in ``cases`` to its expected value."""
    input_df = create_df(spark, f"x {dtype}", [(value,) for value in cases])
    assert_rows(input_df.select("x", column_fn(col("x"))), cases.items(), tolerance=0)


def test_parse_number_matches_reference_on_all_short_strings(spark):
    def reference_parse(text):
        match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        return float(text) if match and math.isfinite(float(text)) else None

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("09.-+eEd \n", repeat=length)
    ]
    texts += ["NaN", "Infinity", "1e999", "0x1p3", "７２", "36,8"]
    long_invalid_case = {"9" * 500_000 + "x": None}
    assert_maps(
        spark,
        "string",
        parse_number,
        {text: reference_parse(text) for text in texts} | long_invalid_case,
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {
        "+7": 7,
        "-07": -7,
        "7.0": None,
        " 7": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_maps(spark, "string", parse_integer, cases)


def test_finite_preserves_extreme_finite_values(spark):
    cases = {
        1.7e308: 1.7e308,
        5e-324: 5e-324,
        math.inf: None,
        -math.inf: None,
        math.nan: None,
        None: None,
    }
    assert_maps(spark, "double", finite, cases)


def test_mean_does_not_overflow(spark):
    assert_rows(
        create_df(spark, "x double", [(1.5e308,), (1.7e308,), (None,)]).agg(mean("x")),
        [(1.6e308,)],
    )


def test_round_stably_ignores_floating_point_error_at_ties(spark):
    cases = {
        math.nextafter(73.65, 0): 36.83,
        math.nextafter(73.65, 99): 36.83,
        -73.65: -36.83,
        73.6499: 36.82,
    }
    assert_maps(spark, "double", lambda total: round_stably(total / 2), cases)


@pytest.mark.parametrize(
    ("keyword", "cases"),
    [
        ("wbc", {"x\nWbC": True, "W.B.C.": False, None: False}),
        ("ck", {"CK-MB": True, "c\N{KELVIN SIGN}": False}),
        ("tni", {"TNI": True, "TNİ": False}),
        ("k+", {"K+ level": True, "kk": False}),
    ],
)
def test_keyword_matching_is_literal_and_ascii_case_insensitive(spark, keyword, cases):
    assert_maps(spark, "string", lambda text: contains_keyword(text, keyword), cases)


def test_extract_labelled_value_uses_first_match_even_if_empty(spark):
    cases = {
        "goals:\nGoals: b": None,
        "\tGOALS \t: a: b \r\n": "a: b",
        "My Goals: a": None,
        "x\rGoals: a": None,
    }
    assert_maps(
        spark, "string", lambda text: extract_labelled_value(text, "Goals"), cases
    )


def test_preview_counts_code_points(spark):
    assert_maps(
        spark,
        "string",
        preview,
        {"\U0001f642" * 151: "\U0001f642" * 150 + "...", "": "...", None: None},
    )


def test_render_template_substitutes_only_declared_placeholders(spark):
    cases = {"{x}": '{"a": {x}} {y} {x}', None: '{"a": } {y} '}
    assert_maps(
        spark,
        "string",
        lambda value: render_template('{"a": {x}} {y} {x}', x=value),
        cases,
    )


def test_stage_prompt_requires_input_but_allows_empty_instruction(spark):
    assert_maps(
        spark,
        "string",
        lambda text: build_stage_prompt("Do.", text),
        {"": "Do.\n\n", None: None},
    )
    assert_maps(spark, "string", lambda text: build_stage_prompt("", text), {"a": "a"})


def test_csv_text_round_trips(spark):
    texts = ["a,b", 'say "no"', " padded ", "two\r\nlines", "back\\slash", "#", None]
    df = create_df(spark, "`a,b` string, n bigint", [(text, 1) for text in texts])
    csv_df = df.select(
        "`a,b`", csv_record(df.columns), csv_line(array("`a,b`", lit("1")))
    )
    for text, record, line in collect_sorted_rows(csv_df):
        assert list(csv.reader(io.StringIO(record, newline=""))) == [
            ["a,b", "n"],
            [text or "", "1"],
        ]
        assert list(csv.reader(io.StringIO(line, newline=""))) == [[text or "", "1"]]


def test_timestamp_functions_ignore_session_dst(spark):
    dst_gap_time = parse_timestamp("03-10 02:30")
    epoch_seconds = int((dst_gap_time - datetime(1970, 1, 1)).total_seconds())
    assert_maps(
        spark,
        "timestamp_ntz",
        lambda ts: unix_seconds(as_utc_timestamp(ts)),
        {dst_gap_time: epoch_seconds},
    )
    cases = {
        dst_gap_time: parse_timestamp("03-10 00:00"),
        parse_timestamp("03-10 06:00"): parse_timestamp("03-10 06:00"),
        parse_timestamp("03-10 23:59"): parse_timestamp("03-10 18:00"),
    }
    assert_maps(
        spark, "timestamp_ntz", lambda ts: period_start(ts, timedelta(hours=6)), cases
    )
    interval_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_timestamp("03-10 01:00"), parse_timestamp("03-10 04:00:00.25"))],
    )
    assert_rows(
        interval_df.select(seconds_between("a", "b").cast("double")), [(10_800.25,)]
    )


def test_period_must_divide_a_day_evenly(spark):
    with pytest.raises(ValueError, match="divide a day"):
        period_start("time", timedelta(hours=7))
