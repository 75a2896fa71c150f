"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_text,
    plan_uses_python,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_records
from wardline.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from wardline.llm.weak_supervision import estimate_reliabilities


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def prior(spark):
    return fit_span_model(create_documents_df(spark, []))


def collect_spans(spark, texts, model) -> list[list[dict]]:
    return [
        row["spans"]
        for row in collect_records(
            find_personal_data(create_documents_df(spark, texts), model).orderBy(
                "doc_id"
            )
        )
    ]


def test_rule_based_spans_match_reference_regexes(spark, prior):
    fragments = [
        *"a_@@..  -+(é😀\n01",
        "255",
        "256",
        "0007",
        "x.y",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)]
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        for spans in collect_spans(spark, texts, prior)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_redacts_ambiguous_spans_based_on_labeler_votes(spark, prior):
    cases = {
        "Contact Maria Schmidt or Dr. Quill Vantree today": "Contact [NAME] or Dr. [NAME] today",
        "the General Public License and Blue Harbour": None,
        "she lives at 12 Old Mill Road.": "she lives at [ADDRESS].",
        "born 1980-02-01, and then published 2001-02-03": "born [BIRTH_DATE], and then published 2001-02-03",
        "SSN 123-45-6789": "SSN [NATIONAL_ID]",
        "part 000-45-6789": None,
        "call (212) 555-0142 or +1 (212) 555-0143": "call [LOCAL_NUMBER] or [PHONE]",
        "card 4111 1111 1111 1112, IBAN DE89 3704 0044 0532 0130 00": "card [ACCOUNT], IBAN [ACCOUNT]",
        "order 90817263544536271, then 4111111111111112": None,
        "\ufeff😀 a@b.cd\ufeff 1.2.3.4@e.fg_h@i.jk": "\ufeff😀 [EMAIL]\ufeff [EMAIL][EMAIL]",
    }
    redacted = redact_personal_data(create_documents_df(spark, cases), prior)
    assert_rows(
        redacted,
        enumerate(expected or original for original, expected in cases.items()),
    )


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.6])
    true_labels = np.where(rng.random((500_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((500_000, 3)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((500_000, 3)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_classifier_detects_names_when_all_labelers_abstain(spark, prior):
    name_texts = [
        f"{generate_text(n, 4)} sworn witness Maria {generate_text(n, 1).title()} testified"
        for n in range(60)
    ]
    place_texts = [
        f"{generate_text(n, 4)} near {generate_text(-n, 2).title()} {generate_text(n, 1)}"
        for n in range(1, 120)
    ]
    model = fit_span_model(
        with_conflicting_columns(
            create_documents_df(spark, [*name_texts, *place_texts, None])
        )
    )
    texts = [
        "a sworn witness Quill Vantree testified",
        "a house near Quill Vantree stood",
    ]
    assert list(map(len, collect_spans(spark, texts, prior))) == [0, 0]
    assert list(map(len, collect_spans(spark, texts, model))) == [1, 0]


def test_redacts_edge_case_rows_without_python_udfs(spark, prior, tmp_path):
    pathological_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 200_000,
        "Aa" * 200_000,
    ]
    rows = [
        (1, None, None),
        (2, "", ""),
        *[(None, "x@y.z", "[EMAIL]")] * 2,
        *((3, text, text) for text in pathological_texts),
    ]
    rows += [
        (4, "é a@b.cd " * 30_000, "é [EMAIL] " * 30_000),
        (5, "a@b" + ".c" * 100_000, "[EMAIL]"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, expected string", rows)
    )
    docs.write.parquet(str(tmp_path / "docs"))
    redacted = redact_personal_data(spark.read.parquet(str(tmp_path / "docs")), prior)
    assert_rows(
        redacted.select("doc_id", "text", "spans"),
        [(doc_id, expected, "mine") for doc_id, _, expected in rows],
    )
    assert not plan_uses_python(redacted) and collect_spans(spark, [], prior) == []
