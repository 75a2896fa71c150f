"""Tests for near-duplicate detection, using brute-force pairwise comparison as the reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_sorted_rows
from wardline.llm import near_duplicates
from wardline.llm.batches import as_matrix
from wardline.llm.components import connected_components
from wardline.llm.hashing import word_hashes
from wardline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wardline.llm.odd_sketch import SimilarityConfig, hamming_distance
from wardline.llm.tiles import build_tiles
from wardline.session import default_settings
from wardline.sources.scratch import interim_tables

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in reference_components(range(len(shingle_sets)), edges).items()
    ]


def test_clusters_match_brute_force_with_small_tiles(spark):
    base_text = generate_text("crowd", 120)
    long_text = generate_text("long", 60_000)
    chain_words = generate_text("chain", 400).split()
    texts = [
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(150)),
        *(
            replace_random_words(generate_text(base_seed, 80), seed, 1 + seed % 3)
            for base_seed in range(12)
            for seed in range(5)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text('shared passage', 60)} {generate_text(seed, seed)}"
            for seed in range(5, 30)
        ),
        *(
            long_text,
            replace_random_words(long_text, 0, 500),
            " ".join(long_text.split()[:20_000]),
        ),
        # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
        *("a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"),
        *(
            None,
            None,
            "",
            " \t\r\n",
            "One two",
            "one\x0bTWO ",
            "two one",
            "École",
            "école",
            "a\xa0b",
            "a b",
        ),
        *("la " * 5, "la " * 50, "w" * 100, "w" * 99 + "x", "nul\0", "nul"),
    ]
    random.Random(1).shuffle(texts)
    with default_settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        clusters = find_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, texts)),
            tile_sketches=16,
            tile_shingles=1_000,
        )
    assert_rows(clusters, brute_force_near_duplicates(texts))


def test_shared_boilerplate_does_not_skew_candidate_buckets(spark, monkeypatch):
    bucket_sizes = []
    original_screen_buckets = near_duplicates._screen_buckets

    def screen_buckets_spy(members, *args):
        bucket_sizes.extend(
            size for _, size in collect_sorted_rows(members.groupBy("bucket").count())
        )
        return original_screen_buckets(members, *args)

    monkeypatch.setattr(near_duplicates, "_screen_buckets", screen_buckets_spy)
    texts = [
        f"{generate_text('footer', 100)} {generate_text(seed, 40)}"
        for seed in range(600)
    ]
    assert (
        find_near_duplicates(create_documents_df(spark, texts), tile_sketches=20)
        .filter("kept")
        .count()
        == 600
    )
    assert max(bucket_sizes, default=0) < 20


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (-3, replace_random_words(text, 0, 1)),
        (None, text),
        (None, None),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "sketch"),
        [(doc_id, "mine") for doc_id in (-3, 7, 8, None, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    config = SimilarityConfig()
    base_text = generate_text("sketch", 1_000)
    texts = [
        base_text,
        *(replace_random_words(base_text, seed, 1 + seed % 28) for seed in range(300)),
        generate_text("other", 1_000),
    ]
    sketches = as_matrix(config.signatures(pa.array(texts))[3])
    distances = hamming_distance(sketches, sketches[0])
    jaccard = np.array(
        [
            len(shingles(text) & shingles(base_text))
            / len(shingles(text) | shingles(base_text))
            for text in texts
        ]
    )
    errors = np.abs([config.estimate(distance) for distance in distances] - jaccard)
    assert (
        errors[jaccard >= 0.75].mean() < 0.025
        and errors[jaccard >= 0.95].mean() < 0.012
    )
    assert distances[jaccard >= 0.75].max() <= config.max_odd_bits < distances[-1]


@given(
    st.lists(
        st.lists(
            st.sampled_from([b" ", b"\n", b"\0", b"a", b"abcdefg", b"\xc3\xa9" * 20])
        ).map(b"".join),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(texts)
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@pytest.mark.parametrize("shape", ["path", "random"])
def test_connected_components_converge_across_partitions(spark, shape):
    rng = random.Random(shape)
    nodes = rng.sample(range(-500, 500), 300)
    edges = (
        list(zip(nodes, nodes[1:]))
        if shape == "path"
        else [tuple(rng.choices(nodes, k=2)) for _ in range(200)]
    )
    with default_settings(spark, NO_COALESCE_OR_BROADCAST_CONF), interim_tables(
        spark
    ) as save:
        actual = collect_sorted_rows(
            connected_components(create_df(spark, "one long, other long", edges), save)
        )
    assert dict(actual) == {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }


def test_splits_skewed_group_into_bounded_tiles_covering_each_pair_once(spark):
    members = spark.range(300).withColumns(
        {
            "group": col("id") < 290,
            "weight": lit(1),
            "is_probe": col("id") % 3 == 0,
            "is_target": lit(True),
            "value": col("id"),
        }
    )
    with interim_tables(spark) as save:
        tiles = collect_sorted_rows(build_tiles(members, 20, save))
    pairs = sorted(
        (probe, target)
        for probes, targets in tiles
        for probe in probes
        for target in targets
    )
    assert pairs == [
        (a, b) for a in range(0, 300, 3) for b in range(300) if (a < 290) == (b < 290)
    ]
    assert max(len(side) for tile in tiles for side in tile) < 40
