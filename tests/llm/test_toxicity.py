"""Tests for toxicity scoring and lexicon fitting. All toxic examples are synthetic."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import avg

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, create_df, collect_records, collect_sorted_rows
from wardline.llm import queries
from wardline.llm.toxicity import fit_lexicon, score_toxicity, with_labels
from wardline.llm.toxicity_lexicon import ENGLISH_LEXICON, Lexicon
from wardline.sources.tables import read_table


def score_texts(spark, texts, lexicon=ENGLISH_LEXICON) -> list[dict]:
    return collect_records(
        score_toxicity(create_documents_df(spark, texts), lexicon).orderBy("doc_id")
    )


def get_hit_counts(row: dict) -> dict[str, int]:
    return {hit["term"]: hit["count"] for hit in row["hits"]}


def test_normalizes_obfuscated_terms_and_skips_allowlisted_phrases(spark):
    cases = {
        "You IDIOTS!": {"idiot*": 1},
        "you 1d10t, $tup1d cl0wn": {"idiot*": 1, "stupid": 1, "clown": 1},
        "what a 1oser": {"loser": 1},
        "ѕtuріd mοrоn": {"stupid": 1, "moron*": 1},
        "ｓｃｕｍ and sc\u200bum and scu\u0336m": {"scum": 3},
        "trash$$$ trash\ntrash": {"trash": 3},
        "Shut -- up": {"shut up": 1},
        "The trash can is full; take out the trash. Garbage collection.": {},
        "That trash can is trash": {"trash": 1},
        "a closer scumble of 5417 scraps": {},
    }
    assert [get_hit_counts(row) for row in score_texts(spark, cases)] == list(
        cases.values()
    )


def test_scores_match_reference_implementation(spark):
    lexicon = Lexicon(
        {"kalo": 3.0, "mine*": 0.5, "pura sute": 9.0}, ["kalo dafe"], bias=-2.0
    )
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices("kalo dafe mine minelo pura sute wiwi vovo".split(), k=size)
        )
        for size in range(40)
    ]

    def compute_expected_score(words: list[str]) -> float:
        bigrams = list(zip(words, [*words[1:], ""]))
        counts = {
            3.0: words.count("kalo") - bigrams.count(("kalo", "dafe")),
            0.5: sum(word.startswith("mine") for word in words),
            9.0: bigrams.count(("pura", "sute")),
        }
        weighted_sum = sum(
            weight * min(count * 100 / (len(words) + 100), 2)
            for weight, count in counts.items()
        )
        return 1 / (1 + math.exp(2 - weighted_sum))

    assert [
        row["score"] for row in score_texts(spark, texts, lexicon)
    ] == pytest.approx([compute_expected_score(text.split()) for text in texts])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000) + " idiot"
    rows = [(1, None), (2, ""), (None, "stupid idiot"), (4, long_text), (4, long_text)]
    actual = collect_records(
        score_toxicity(
            with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
        ).orderBy("doc_id")
    )
    assert [
        (row["doc_id"], row["n_words"], len(row["hits"]), row["score"] > 0.7)
        for row in actual
    ] == [
        (None, 2, 2, True),
        (1, 0, 0, False),
        (2, 0, 0, False),
        (4, 200_001, 1, False),
        (4, 200_001, 1, False),
    ]
    assert {row["odd.name"] for row in actual} == {"mine"} and actual[1][
        "score"
    ] == pytest.approx(1 / (1 + math.exp(4)))
    assert (
        score_texts(spark, []) == []
        and get_hit_counts(score_texts(spark, ["idiot"], Lexicon({}))[0]) == {}
    )


@pytest.mark.parametrize("rows", [[], [("idiot", 1), (None, 1), ("fine", None)]])
def test_fit_returns_default_lexicon_without_both_classes(spark, rows):
    assert (
        fit_lexicon(create_df(spark, "text string, toxic int", rows)) == ENGLISH_LEXICON
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_joins_labels_with_and_without_broadcast(spark, max_broadcast):
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(0, 0), (1, 0), (1, 1), (None, 1), (9, 1)]
    )
    assert collect_sorted_rows(
        with_labels(create_documents_df(spark, "abc"), labels_df, max_broadcast)
    ) == [("a", 0), ("b", 1)]


def test_fit_updates_only_bias_when_no_terms_match(spark):
    lexicon = fit_lexicon(
        create_df(spark, "text string, toxic int", [(None, 1), ("", 0)])
    )
    assert lexicon.weights == ENGLISH_LEXICON.weights and abs(lexicon.bias) < 0.1


def test_learned_stem_matches_unseen_suffixes(spark):
    rows = [
        (
            generate_text(n, 60)
            + f" zorg{generate_text(n, 1)} zorg{generate_text(-n, 1)}" * (n % 5 == 0),
            int(n % 5 == 0),
        )
        for n in range(1, 200)
    ]
    lexicon = fit_lexicon(
        with_conflicting_columns(create_df(spark, "text string, toxic int", rows))
    )
    toxic, clean = score_texts(
        spark,
        [generate_text("new", 50) + " zorgish Z0RGLY", generate_text("new", 50)],
        lexicon,
    )
    assert toxic["score"] > 0.9 and clean["score"] < 0.05


def test_fit_learns_large_vocabulary_without_redundant_terms(spark):
    words = [
        "".join(letters) + "orgish" for letters in product("bcdfghjkmnpqr", repeat=3)
    ]
    rows = [(word, 1) for word in words] * 3 + [("fine", 0)] * 20_000
    numbered_rows = [
        (f"{text} {n}", toxic)
        for n, (text, toxic) in enumerate(random.Random(0).sample(rows, len(rows)))
    ]
    lexicon = fit_lexicon(create_df(spark, "text string, toxic int", numbered_rows))
    assert sum(row["score"] > 0.5 for row in score_texts(spark, words, lexicon)) == len(
        words
    )
    assert (
        sorted(
            term
            for term in lexicon.weights.keys() - ENGLISH_LEXICON.weights.keys()
            if term[0].isalpha()
        )
        == words
    )


def test_fit_enforces_max_terms_excluding_nested_stems(spark):
    labelled_df = create_df(
        spark, "text string, toxic int", [("zorgish blargish", 1), ("fine", 0)] * 50
    )
    assert {"zorgish", "blargish"} <= fit_lexicon(
        labelled_df, max_terms=2
    ).weights.keys()
    with pytest.raises(ValueError, match="max_terms"):
        fit_lexicon(labelled_df, max_terms=1)


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    predictions_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
