"""Tests for language identification."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_data_dir, create_df, collect_sorted_rows
from wardline.llm import queries
from wardline.llm.language import (
    HASH_BITS,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from wardline.sources.tables import read_table

SYLLABLES = {"north": "ka lo mi ne sk", "south": "ka lo ción ña mi"}
TRAINING_ROWS = [
    (generate_text(seed, 12, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "west"), ("unlabelled words", None)]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, "text string, lang string", rows))
    )


def test_posteriors_match_naive_bayes_without_feature_hashing(spark, model):
    def extract_ngrams(text: str) -> list[str]:
        return [
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        ]

    counts_by_lang = {
        lang: Counter(
            ngram
            for text, label in TRAINING_ROWS
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in SYLLABLES
    }

    def predict_reference(text: str) -> tuple[str, float]:
        likelihoods = {
            lang: math.prod(
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**HASH_BITS)
                for ngram in extract_ngrams(text)
            )
            ** 0.25
            for lang, counts in counts_by_lang.items()
        }
        return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
            likelihoods.values()
        )

    texts = ["kalo", "mine", "loña mi", "sk", "mika lo"]
    predictions = identify_languages(
        create_documents_df(spark, [f"{text.upper()}!!" for text in texts]),
        model,
        keep=["doc_id"],
    )
    assert_rows(
        predictions,
        [(doc_id, *predict_reference(text)) for doc_id, text in enumerate(texts)],
        tolerance=1e-6,
    )


def test_handles_edge_case_rows(spark, model):
    # The text starts in one language but is mostly in the other.
    long_text = (
        generate_text(0, 30_000, SYLLABLES["north"])
        + " "
        + generate_text(0, 150_000, SYLLABLES["south"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \0 😀"),
        (None, "nesk"),
        (5, long_text),
        (5, long_text),
        (6, "文"),
    ]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    predictions = identify_languages(docs, model).select(
        "doc_id", "lang_pred", F.round("score", 1)
    )
    assert [row[:2] for row in collect_sorted_rows(predictions) if row[2] != 0.5] == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (5, "south"),
        (5, "south"),
        (None, "north"),
    ]

    identified_docs = drop_unidentified(docs, model, min_score=0.9)
    assert identified_docs.columns == docs.columns
    assert collect_sorted_rows(identified_docs.select("doc_id", "score", "others")) == [
        (doc_id, "mine", "mine") for doc_id in (5, 5, None)
    ]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_df(spark, "text string, lang string", [("same", "b"), ("same", "a")])
    )
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["same"]), tied_model, keep=[])
    ) == [("a", 0.5)]


def test_handles_empty_training_data_or_documents(spark, model):
    empty_model = fit_language_model(create_df(spark, "text string, lang string", []))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["words"]), empty_model, keep=[])
    ) == [("und", 0.0)]
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(
            create_df(spark, "text string, lang string", TRAINING_ROWS), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark):
    sf_dir = get_data_dir("sf0.01")
    predictions = (
        queries.language_id(spark, sf_dir)
        .filter("held_out")
        .join(read_table(spark, sf_dir, "documents"), "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )
