"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified on full shingle sets.

Buckets are never truncated or expanded into all pairs:

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Compare each bucket member with the bucket's *anchor*, its smallest id. This connects most
   of even a very large cluster in linear time.
3. Prune members of oversized buckets that have too many unique shingles to match any other member.
   This is lossless, and empties the buckets caused by widely shared boilerplate.
4. Where a bucket still spans several clusters, screen members outside the largest cluster against
   all members, in tiles of sketches. This yields (document, cluster block) candidates, and
   a task stops comparing two clusters once it finds an edge between them.
5. Merge whole clusters along those edges, so members of a large cluster are not redistributed again.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    first,
    lit,
    max_by,
    pmod,
    size,
    struct,
    xxhash64,
    zip_with,
)

from wardline.llm.batches import (
    as_matrix,
    chunk_by_weight,
    list_offsets,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from wardline.llm.components import connected_components
from wardline.llm.odd_sketch import SimilarityConfig, hamming_distance
from wardline.llm.tiles import build_tiles
from wardline.operators.joins import lookup_join
from wardline.sources.scratch import SaveFn, interim_tables, materialize

_SIGNATURE_COLUMNS = {
    "n_shingles": "long",
    "fingerprint": "binary",
    "buckets": "array<long>",
    "sketch": "array<long>",
}
_PAIR_BATCH_SIZE = 50_000


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_sketches: int = 1024,
    tile_shingles: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are connected if the Jaccard
    similarity of their shingle sets meets the threshold; ``component_id`` is the smallest id in the connected
    component, and that document is kept. Tile sizes bound task memory and do not affect the result.

    A text shorter than the shingle size counts as one shingle. Null or blank texts have no shingles and match
    nothing. Rows with the same id are assumed to be identical and produce one result. Rows with a null id
    cannot be referenced and are omitted.
    """
    docs = docs.select(col("doc_id").cast("long").alias("doc_id"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with interim_tables(docs.sparkSession) as save:
        signatures_df = save(
            map_texts(
                docs, lambda: rule.signatures, _SIGNATURE_COLUMNS, keep=["doc_id"]
            )
        )
        signature_aggs = (
            first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
        )
        distinct_df = signatures_df.filter("n_shingles > 0").groupBy("fingerprint")
        distinct_df = save(
            distinct_df.agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
        )
        members_df = _shared_buckets(distinct_df, save)

        member_sketches_df = distinct_df.select("doc_id", "n_shingles", "sketch").join(
            members_df.select("doc_id").distinct(), "doc_id"
        )
        shingle_sets_df = docs.join(
            member_sketches_df.hint("shuffle_hash"), "doc_id"
        ).dropDuplicates(["doc_id"])
        shingle_sets_df = save(
            map_texts(
                shingle_sets_df,
                lambda: rule.shingle_lists,
                {"shingles": "array<long>"},
                keep=member_sketches_df.columns,
            )
        )

        non_anchors_df = members_df.filter("doc_id != anchor")
        clusters_df = connected_components(
            _anchor_links(non_anchors_df, shingle_sets_df, rule), save
        )
        assignments_df = _assign_class_blocks(
            shingle_sets_df, clusters_df, tile_shingles, save
        )
        remaining_df = _prune_bucket_members(
            non_anchors_df.filter("size > 2"),
            shingle_sets_df,
            rule,
            tile_sketches,
            save,
        )
        candidates_df = _screen_buckets(
            remaining_df, assignments_df, rule, tile_sketches, save
        )
        edges_df = _verify_candidates(
            candidates_df, assignments_df, shingle_sets_df, rule, tile_shingles, save
        )
        merged_clusters_df = connected_components(edges_df, save).toDF("label", "root")
        components_df = lookup_join(
            assignments_df.select("doc_id", "label"), merged_clusters_df, ["label"]
        )

        roots_df = distinct_df.join(components_df, "doc_id", "left").select(
            "fingerprint", coalesce("root", "label", "doc_id").alias("root")
        )
        result_df = (
            signatures_df.join(roots_df, "fingerprint", "left")
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min(coalesce("root", "doc_id")).alias("component_id"),
            )
        )
        return materialize(
            result_df.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns. Rows with a null id are always kept."""
    duplicate_ids_df = (
        find_near_duplicates(docs, rule).filter(~col("kept")).select("doc_id")
    )
    deduplicated_df = (
        docs.filter("doc_id IS NOT NULL")
        .dropDuplicates(["doc_id"])
        .join(duplicate_ids_df, "doc_id", "left_anti")
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated_df)


def _shared_buckets(distinct_signatures: DataFrame, save: SaveFn) -> DataFrame:
    """Return the members of buckets containing more than one shingle set, with each bucket's anchor and size."""
    members_df = distinct_signatures.select(
        "doc_id", explode("buckets").alias("bucket")
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("size")
    )
    return save(
        members_df.join(
            save(buckets_df.filter("size > 1")).hint("shuffle_hash"), "bucket"
        )
    )


def _anchor_links(
    followers: DataFrame, shingle_sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def select_anchor_column(name: str) -> DataFrame:
        return shingle_sets.select(
            col("doc_id").alias("anchor"), col(name).alias(f"anchor_{name}")
        )

    xor_bit_counts = zip_with(
        "sketch", "anchor_sketch", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    is_candidate = (
        aggregate(xor_bit_counts, lit(0), lambda acc, count: acc + count)
        <= rule.max_odd_bits
    )
    pairs_df = followers.select("doc_id", "anchor").distinct()
    candidates_df = (
        pairs_df.join(select_anchor_column("sketch"), "anchor")
        .join(shingle_sets, "doc_id")
        .filter(is_candidate)
    )
    intersection_size = size(array_intersect("shingles", "anchor_shingles")).cast(
        "long"
    )
    is_match = rule.is_met(
        intersection_size, col("n_shingles"), size("anchor_shingles")
    )
    return (
        candidates_df.join(select_anchor_column("shingles"), "anchor")
        .filter(is_match)
        .select("doc_id", "anchor")
    )


def _assign_class_blocks(
    shingle_sets: DataFrame, clusters: DataFrame, shingles_per_block: int, save: SaveFn
) -> DataFrame:
    """Assign each set its cluster ``label``, the cluster's shingle count (``bulk``) and a ``block`` within it."""
    labelled_df = shingle_sets.drop("shingles").join(
        clusters.toDF("doc_id", "label"), "doc_id", "left"
    )
    labelled_df = labelled_df.withColumn("label", coalesce("label", "doc_id"))
    cluster_sizes_df = save(
        labelled_df.groupBy("label").agg(F.sum("n_shingles").alias("bulk"))
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("bulk") / shingles_per_block))
    return save(
        labelled_df.join(cluster_sizes_df, "label").withColumn(
            "block", xxhash64("label", salt)
        )
    )


def _prune_bucket_members(
    followers: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityConfig,
    size_threshold: int,
    save: SaveFn,
) -> DataFrame:
    """Remove from oversized buckets the members that provably match no other member of any oversized bucket."""
    is_oversized = col("size") > size_threshold
    shingles_df = shingle_sets.join(
        followers.filter(is_oversized), "doc_id", "left_semi"
    ).select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    doc_frequencies_df = shingles_df.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("loner"),
        F.min("n_shingles").alias("total"),
    )
    unique_counts_df = (
        doc_frequencies_df.filter("holders = 1").groupBy("loner", "total").count()
    )
    # Upper bound on similarity: the best possible match contains exactly the document's non-unique shingles.
    shared_count = col("total") - col("count")
    unmatchable_df = unique_counts_df.filter(
        ~rule.is_met(shared_count, col("total"), shared_count)
    )
    return save(
        followers.join(
            unmatchable_df, is_oversized & (col("doc_id") == col("loner")), "left_anti"
        )
    )


def _screen_buckets(
    followers: DataFrame,
    placed: DataFrame,
    rule: SimilarityConfig,
    capacity: int,
    save: SaveFn,
) -> DataFrame:
    """Pair each document with blocks of other clusters where a member of the same bucket has a similar sketch."""
    members_df = followers.select("bucket", "doc_id").join(placed, "doc_id")
    counts_by_bucket = members_df.groupBy("bucket", "label").count().groupBy("bucket")
    mixed_buckets_df = counts_by_bucket.agg(
        max_by("label", "count").alias("largest"), F.count("*").alias("classes")
    ).filter("classes > 1")
    unresolved_df = (
        followers.select("bucket", "doc_id")
        .join(save(mixed_buckets_df), "bucket")
        .join(placed, "doc_id")
    )
    is_minority = col("label") != col("largest")
    tile_input_df = unresolved_df.select(
        col("bucket").alias("group"),
        col("doc_id").alias("id"),
        lit(1).alias("weight"),
        is_minority.alias("is_probe"),
        lit(True).alias("is_target"),
        struct(
            "doc_id", "label", "bulk", "block", is_minority.alias("minor"), "sketch"
        ).alias("value"),
    )
    candidates_df = build_tiles(tile_input_df, capacity, save).mapInArrow(
        partial(_screen_candidate_batches, rule), "doc_id long, label long, block long"
    )
    return save(candidates_df.distinct())


def _screen_candidate_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_offsets = list_offsets(batch["probes"])
        target_offsets = list_offsets(batch["targets"])
        rows = pa.concat_arrays([batch["probes"].flatten(), batch["targets"].flatten()])
        doc_id, label, cluster_size, block, is_minority = (
            rows.field(index).to_numpy(zero_copy_only=False) for index in range(5)
        )
        sketches = as_matrix(rows.field("sketch"))
        first_target = np.repeat(
            target_offsets[:-1] + probe_offsets[-1], np.diff(probe_offsets)
        )
        target_count = np.repeat(np.diff(target_offsets), np.diff(probe_offsets))
        for start, stop in chunk_by_weight(target_count, _PAIR_BATCH_SIZE):
            probe_indices = np.repeat(np.arange(start, stop), target_count[start:stop])
            target_indices = concat_ranges(
                first_target[start:stop], target_count[start:stop]
            )
            # Pairs of minority-cluster members appear twice, with probe and target swapped; keep only one.
            pairs = np.stack([probe_indices, target_indices])[
                :,
                ~is_minority[target_indices]
                | (label[probe_indices] > label[target_indices]),
            ]
            pairs = pairs[
                :,
                hamming_distance(sketches[pairs[0]], sketches[pairs[1]])
                <= rule.max_odd_bits,
            ]
            smaller, larger = np.where(
                cluster_size[pairs[0]] <= cluster_size[pairs[1]], pairs, pairs[::-1]
            )
            candidates = pa.table(
                {
                    "doc_id": doc_id[smaller],
                    "label": label[smaller],
                    "block": block[larger],
                }
            )
            yield from candidates.group_by(
                candidates.column_names, use_threads=False
            ).aggregate([]).to_batches()


def _verify_candidates(
    candidates: DataFrame,
    placed: DataFrame,
    shingle_sets: DataFrame,
    rule: SimilarityConfig,
    capacity: int,
    save: SaveFn,
) -> DataFrame:
    """Verify candidates against full shingle sets and return the label pairs of connected clusters."""
    block_members_df = placed.select("doc_id", "label", "block").join(
        candidates, "block", "left_semi"
    )
    tile_input_df = candidates.withColumn("is_probe", lit(True)).unionByName(
        block_members_df.withColumn("is_probe", lit(False))
    )
    tile_input_df = tile_input_df.join(shingle_sets, "doc_id").select(
        col("block").alias("group"),
        col("doc_id").alias("id"),
        col("n_shingles").alias("weight"),
        "is_probe",
        (~col("is_probe")).alias("is_target"),
        struct("label", "sketch", "shingles").alias("value"),
    )
    return build_tiles(tile_input_df, capacity, save).mapInArrow(
        partial(_verify_candidate_batches, rule), "label long, partner long"
    )


def _verify_candidate_batches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_distance = rule.max_odd_bits
    seen_edges = set()
    for batch in batches:
        probe_offsets = list_offsets(batch["probes"])
        target_offsets = list_offsets(batch["targets"])
        probes = _ShingleSets(batch["probes"].flatten())
        targets = _ShingleSets(batch["targets"].flatten())
        edges = []
        for probe_index, tile_index in enumerate(
            np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
        ):
            start, stop = target_offsets[tile_index : tile_index + 2]
            if (
                label_pair := (probes.labels[probe_index], targets.labels[start])
            ) in seen_edges:
                continue
            distances = hamming_distance(
                targets.sketches[start:stop], probes.sketches[probe_index]
            )
            nearest_targets = (
                start
                + np.argsort(distances)[: np.count_nonzero(distances <= max_distance)]
            )
            if targets.any_resembles(
                probes.shingles_of(probe_index), nearest_targets, rule
            ):
                seen_edges.add(label_pair)
                edges.append(label_pair)
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["label", "partner"]
        )


class _ShingleSets:
    """Cluster labels, sketches and sorted shingles for a batch of documents."""

    def __init__(self, rows: pa.StructArray):
        self.labels = rows.field("label").to_numpy()
        self.sketches = as_matrix(rows.field("sketch"))
        self._shingles = rows.field("shingles").flatten().to_numpy()
        self._offsets = list_offsets(rows.field("shingles"))

    def shingles_of(self, row: int) -> np.ndarray:
        return self._shingles[self._offsets[row] : self._offsets[row + 1]]

    def any_resembles(
        self, shingles: np.ndarray, rows: np.ndarray, rule: SimilarityConfig
    ) -> bool:
        """Return whether any of ``rows`` is a near duplicate of ``shingles``, checking in order in growing chunks."""
        chunk_size = 1
        while len(rows):
            chunk = rows[:chunk_size]
            rows = rows[chunk_size:]
            chunk_size = 8 * chunk_size
            sizes = self._offsets[chunk + 1] - self._offsets[chunk]
            target_shingles = self._shingles[concat_ranges(self._offsets[chunk], sizes)]
            is_shared = (
                shingles.take(np.searchsorted(shingles, target_shingles), mode="clip")
                == target_shingles
            )
            is_match = rule.is_met(
                np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
                ),
                len(shingles),
                sizes,
            )
            if is_match.any():
                return True
        return False
