"""Tests for secret scanning. All credentials here are random strings, made up for the tests."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit

from tests.llm.support import generate_text, plan_uses_python, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_records
from wardline.llm.forest import fit_forest
from wardline.llm.secret_scan import (
    candidate_features,
    find_candidates,
    fit_secret_forest,
    scan_secrets,
)

FILES_SCHEMA = "doc_id long, path string, text string"


def create_labelled_files_df(spark, seed: int):
    rng = random.Random(seed)

    def generate_example(index: int) -> tuple[str, str, bool]:
        alphanumeric_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
        )
        hex_token = f"{rng.getrandbits(160):040x}"
        words = rng.sample(
            ["your", "api", "key", "here", "client", "default", "value", "service"], 3
        )
        return [
            ("src/app.py", f'apiKey = "{alphanumeric_token}"', True),
            ("deploy/.env", f"DB_PASSWORD={hex_token}", True),
            ("tests/app.py", f'apiKey = "{alphanumeric_token}"', False),
            ("deploy/.env", f"GIT_COMMIT={hex_token}", False),
            ("src/app.py", f'apiKey = "{"_".join(words)}"', False),
            ("src/app.py", f"new {''.join(words).title()}FactoryProvider()", False),
        ][index % 6]

    rows = [
        (n, path, f"{generate_text(n, 3)}\n{text}\n{generate_text(-n, 3)}", is_secret)
        for n in range(300)
        for path, text, is_secret in [generate_example(n)]
    ]
    return with_conflicting_columns(
        create_df(spark, f"{FILES_SCHEMA}, is_secret boolean", rows)
    )


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(find_candidates(create_labelled_files_df(spark, 0)))


def test_separates_secrets_from_false_positives_on_held_out_data(spark, forest):
    files_df = create_labelled_files_df(spark, 1)
    predictions, labels = (
        dict(df.select("doc_id", "is_secret").collect())
        for df in (scan_secrets(files_df, forest), files_df)
    )
    assert predictions.keys() == labels.keys()
    assert sum(
        predictions[doc_id] == is_secret for doc_id, is_secret in labels.items()
    ) >= 0.98 * len(labels)


def test_features(spark):
    candidate_df = create_df(
        spark,
        "value string, path string, before string, after string",
        [("userKey42x", "a/tests/b", 'x\nauthToken = "', '"')],
    )
    (actual,) = collect_records(candidate_df.withColumns(candidate_features()))
    expected = {
        "length": 10,
        "case_transitions": 0.2,
        "digit_transitions": 0.2,
        "dictionary_coverage": 0.7,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert {name for name, value in actual.items() if value is True} == {
        "example_path",
        "assigned",
        "quoted",
        "after_secret_word",
    }


def test_forest_learns_xor(spark):
    x = col("id") % 10
    y = floor(col("id") / 10) % 10
    training_df = spark.range(2_000).select(
        array(x, y).cast("array<double>").alias("features"),
        ((x < 3) != (y < 6)).cast("double").alias("label"),
    )
    probability = fit_forest(training_df, trees=15, depth=8).chance(col("features"))
    assert training_df.filter(F.round(probability) != col("label")).count() == 0


def test_scans_edge_case_rows_without_python_udfs(spark, forest, tmp_path):
    api_key = "q8Zr2LmX0vB7nT4kW9sD"
    long_text = f'😀 {generate_text(0, 200_000)} apiKey = "{api_key}"'
    rows = [
        (1, "a", None),
        (2, "b", ""),
        (None, None, f"apiKey={api_key}"),
        *[(4, "src/app.py", long_text)] * 2,
        (5, "c", "X" * 200_000),
    ]
    with_conflicting_columns(create_df(spark, FILES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "files")
    )
    findings_df = scan_secrets(spark.read.parquet(str(tmp_path / "files")), forest)
    digest = hashlib.sha256(api_key.encode()).hexdigest()
    start = long_text.index(api_key)
    assert_rows(
        findings_df.filter("is_secret").select("doc_id", "start", "end", "sha256"),
        [(None, 7, 27, digest), *[(4, start, start + 20, digest)] * 2],
    )
    assert not plan_uses_python(findings_df)


def test_handles_empty_input_and_unlabelled_training_data(spark, forest):
    assert scan_secrets(create_df(spark, FILES_SCHEMA, []), forest).count() == 0
    untrained_forest = fit_secret_forest(
        find_candidates(create_labelled_files_df(spark, 0)).withColumn(
            "is_secret", lit(None).cast("boolean")
        )
    )
    assert_rows(
        scan_secrets(
            create_df(spark, FILES_SCHEMA, [(1, "a", "key=changeme")]), untrained_forest
        ).select("score", "is_secret"),
        [(0.5, True)],
    )
