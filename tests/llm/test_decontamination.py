"""Tests for benchmark decontamination, using full alignment of every item-document pair as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_records, collect_sorted_rows
from wardline.llm.decontamination import (
    align,
    contamination_report,
    drop_contaminated,
    find_leaks,
)

BENCHMARK_ITEMS = [generate_text(f"item {i}", 20 + 5 * i) for i in range(6)]


def items(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_alignment_score_matches_smith_waterman(item, passage):
    assert align(np.array(item), np.array(passage))[0] == smith_waterman(item, passage)


def test_edited_copy_scores_match_full_alignment_regardless_of_block_size(spark):
    rng, texts = random.Random(0), []
    for i in range(60):
        words = replace_random_words(BENCHMARK_ITEMS[i % 6], i, i % 5).split()
        del words[(start := rng.randrange(len(words))) : start + i % 3]
        words.insert(rng.randrange(len(words)), generate_text(-i, i % 4))
        texts.append(
            " ".join(
                [
                    generate_text(i, i),
                    *(words if i % 7 else words[:6]),
                    generate_text(i + 0.5, 20),
                ]
            )
        )
    scores = {
        (doc_id, item_id): smith_waterman(item.split(), text.split())
        / (2 * len(item.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    }
    expected = [(*pair, score) for pair, score in scores.items() if score >= 0.5]
    assert len(expected) > 45
    for block_characters in (10**6, 500):
        leaks = find_leaks(
            create_documents_df(spark, texts),
            items(spark, enumerate(BENCHMARK_ITEMS)),
            block_characters=block_characters,
        )
        assert_rows(leaks.select("doc_id", "item_id", "score"), expected)


@pytest.mark.parametrize("repeats", [1, 20])
def test_detects_heavily_edited_copies_with_low_ngram_overlap(spark, repeats):
    # Synthetic edits: corrupt two of every seven words, leaving one in seven 3-grams intact.
    copies = [
        ["xx" if i % 7 in (3, 6) else word for i, word in enumerate(item.split())]
        for item in BENCHMARK_ITEMS
    ]
    texts = [
        " ".join([generate_text(n, n), *words, generate_text(-n, 20)])
        for n, words in enumerate(copies * repeats)
    ]
    expected = [
        (
            n,
            n % 6,
            smith_waterman(BENCHMARK_ITEMS[n % 6].split(), text.split())
            / (2 * len(copies[n % 6])),
        )
        for n, text in enumerate(texts)
    ]
    leaks = find_leaks(
        create_documents_df(spark, texts), items(spark, enumerate(BENCHMARK_ITEMS))
    )
    assert_rows(leaks.select("doc_id", "item_id", "score"), expected)


def test_detects_widespread_leak_but_ignores_common_phrase(spark):
    phrase = "which of the following is true"
    texts = [
        f"{generate_text(n, 9)} {phrase} {replace_random_words(BENCHMARK_ITEMS[3], 0, 6) if n % 4 else ''}"
        for n in range(400)
    ]
    report = contamination_report(
        create_documents_df(spark, texts),
        items(spark, [(1, f"{phrase} {BENCHMARK_ITEMS[3]}")]),
    )
    assert_rows(
        report.select("doc_id", "contaminated"), [(n, n % 4 > 0) for n in range(400)]
    )


@pytest.mark.parametrize("length, piece", [(60, 60), (256, 256), (600, 200)])
def test_flags_13_gram_but_not_12_gram_overlap_at_any_offset(spark, length, piece):
    item = [f"w{n}" for n in range(length)]
    ngrams = [
        item[start : start + size]
        for size in (13, 12)
        for start in range(length - size + 1)
    ]
    texts = [
        " ".join([generate_text(n, 5), *ngram, generate_text(-n, 5)])
        for n, ngram in enumerate(ngrams)
    ]
    leaks = find_leaks(
        create_documents_df(spark, texts), items(spark, [(0, " ".join(item))])
    )
    assert_rows(
        leaks.select("doc_id", "score"), [(n, 13 / piece) for n in range(length - 12)]
    )


def test_fully_aligns_copy_with_many_insertions(spark):
    # Synthetic edits: filler inserted after the first three words more than doubles the copy's length.
    item = [f"w{n}" for n in range(60)]
    text = " ".join("xx " * (1 + i % 2) * (i > 2) + word for i, word in enumerate(item))
    leaks = find_leaks(
        create_documents_df(spark, [text]), items(spark, [(0, " ".join(item))])
    )
    assert_rows(leaks.select("score"), [(smith_waterman(item, text.split()) / 120,)])


def test_handles_edge_case_rows(spark):
    uppercase_item = "!! ".join(BENCHMARK_ITEMS[0].upper().split())
    long_text = (
        f"😀 {generate_text('long', 150_000)}\n{uppercase_item} | {uppercase_item}"
    )
    excerpts = BENCHMARK_ITEMS[5].split()[:20], BENCHMARK_ITEMS[5].split()[20:40]
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, BENCHMARK_ITEMS[1]),
        (None, "to be"),
        *enumerate(map(" ".join, excerpts), 4),
    ]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    benchmark = items(
        spark,
        [
            (9, BENCHMARK_ITEMS[0]),
            (8, BENCHMARK_ITEMS[0]),
            (8, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[1]),
            (5, BENCHMARK_ITEMS[5]),
            (6, None),
            (7, "to be"),
        ],
    )

    report = collect_records(
        contamination_report(docs, benchmark).filter("contaminated").orderBy("doc_id")
    )
    assert [
        (row["doc_id"], row["item_id"], row["n_items"], row["score"]) for row in report
    ] == [
        (None, None, 1, 1),
        (3, 8, 2, 1),
        (3, 8, 2, 1),
        (4, 5, 1, 20 / 45),
        (5, 5, 1, 20 / 45),
    ]
    assert (report[1]["start"], report[1]["end"]) == (
        long_text.index(uppercase_item),
        long_text.index(uppercase_item) + len(uppercase_item),
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs.select("doc_id")
    ) == [(1,), (2,), (None,)]


def test_matches_long_and_repetitive_items_in_chunks(spark):
    long_item = generate_text("book", 100_000)
    repetitive_item = "la " * 100_000
    texts = [
        long_item,
        repetitive_item,
        " ".join(long_item.split()[-400:]),
        generate_text("other", 400),
    ]
    report = contamination_report(
        create_documents_df(spark, texts),
        items(spark, [(7, long_item), (8, repetitive_item)]),
    )
    assert_rows(
        report.select("doc_id", "item_id", "score"),
        [(0, 7, 1.0), (1, 8, 1.0), (2, 7, 1.0), (3, None, 0.0)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        contamination_report(
            create_documents_df(spark, []), items(spark, enumerate(BENCHMARK_ITEMS))
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        contamination_report(
            create_documents_df(spark, BENCHMARK_ITEMS[:1]), items(spark, [])
        )
    ) == [(0, False, 0.0, 0, None, None, None)]
