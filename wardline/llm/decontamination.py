"""Detect test set leakage in training documents using n-gram seeding and Smith-Waterman alignment.

Test items are indexed in size-bounded blocks and joined to the documents map-side, so no text is
shuffled and frequent n-grams don't become hot keys. Each n-gram shared by a document and an item
produces a candidate passage, which is aligned unless it has too few of the item's words to be a leak.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardline.llm.batches import (
    CharacterMap,
    as_strings,
    code_points,
    chunk_by_weight,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from wardline.llm.hashing import combine_hashes, ngram_hashes, word_hashes
from wardline.sources.scratch import materialize, materialize_union

# Alignment scoring: the reward for a matching word, and the penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

_SEED_BATCH_SIZE = 500_000
_WORD_BATCH_SIZE = 100_000
_FILTER_BITS = 22


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a passage as a leaked test item.

    Every n-gram of ``seed_words`` words in an item is a seed, regardless of corpus frequency, and a leak
    must contain at least one. An alignment that scores as much as ``enough_words`` matching words is a leak
    regardless of item length. Otherwise it must reach both ``min_score`` times the exact-match score and
    the score of ``min_words`` matching words; shorter items must match exactly. Items longer than
    ``piece_words`` are split into evenly sized pieces with 50% overlap, so matches that span a boundary
    aren't missed. All pieces are searched for, and the best match is used.
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    piece_words: int = 256
    enough_words: int = 13

    def least_points(self, item_words: int) -> float:
        return MATCH * min(
            self.enough_words,
            max(self.min_score * item_words, min(self.min_words, item_words)),
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_characters: int = 8_000_000,
) -> DataFrame:
    """Find the best match for each test item (``item_id``, ``text``) in each document that contains it.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``score`` (1 for an exact match) and the passage's
    ``start`` and ``end`` in code points. Case and punctuation are ignored, and ties go to the earliest
    passage. Null or empty texts and items shorter than a seed never match. Duplicate rows are counted
    once. Items are processed in blocks of about ``block_characters``, with one document scan per block.
    """
    docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / block_characters
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    matches = materialize_union(
        docs.sparkSession,
        (
            _find_block_leaks(docs, items.filter(block_id == n), criteria)
            for n in range(num_blocks)
        ),
    )
    best_match = max_by(
        struct("score", "start", "end"), struct("score", -col("end"), "start")
    )
    key_cols = ["doc_id", "text_hash", "item_id"]
    return (
        matches.groupBy(key_cols)
        .agg(best_match.alias("best"))
        .select(*key_cols, "best.*")
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Report a ``contaminated`` flag, the leaked item count and the best match for each row of ``docs``.

    Clean rows have a score of 0 and a null item and passage. Ties go to the smaller ``item_id``.
    """
    best_match = min_by(
        struct("score", "item_id", "start", "end"), struct(-col("score"), "item_id")
    )
    leaks = find_leaks(docs, items, criteria).groupBy(
        col("doc_id").alias("leaked_id"), "text_hash"
    )
    leaks = materialize(
        leaks.agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    docs = docs.select("doc_id", "text")
    return (
        docs.select("doc_id", xxhash64("text").alias("own_hash"))
        .join(
            leaks,
            _document_join_condition(col("doc_id"), col("own_hash"), leaks),
            "left",
        )
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("best.score", lit(0.0)).alias("score"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.start",
            "best.end",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a leaked test item, preserving all columns."""
    leaks = materialize(
        find_leaks(docs, items, criteria)
        .select(col("doc_id").alias("leaked_id"), "text_hash")
        .distinct()
    )
    return docs.join(
        leaks,
        _document_join_condition(docs["doc_id"], xxhash64(docs["text"]), leaks),
        "left_anti",
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman local alignment's raw score and end positions in the item and passage."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
        )
        # A running maximum applies all gap penalties along the passage in one vectorized step.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def _document_join_condition(
    doc_id: Column, text_hash: Column, leaks: DataFrame
) -> Column:
    """Match on id and text hash. The hash distinguishes rows with null or duplicate ids."""
    return doc_id.eqNullSafe(leaks["leaked_id"]) & (text_hash == leaks["text_hash"])


def _find_block_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    block = items.toArrow()
    hashed_items = _HashedTexts(
        block["text"].combine_chunks(), CharacterMap(_plain), criteria.seed_words
    )
    piece_to_item = hashed_items.cut_into_pieces(criteria.piece_words)
    positions = hashed_items.whole(np.arange(len(hashed_items.ngrams)))
    ngrams, ngram_idx = np.unique(hashed_items.ngrams[positions], return_inverse=True)
    seed_idx, piece_idx = np.divmod(
        np.unique(ngram_idx << 32 | hashed_items.text_at(positions)), 1 << 32
    )
    tables = (
        ngrams[seed_idx],
        piece_idx,
        hashed_items.hashes,
        hashed_items.offsets,
        piece_to_item,
    )
    index_broadcast = docs.sparkSession.sparkContext.broadcast(
        (*tables, block["item_id"].combine_chunks())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *tables, item_ids = index_broadcast.value
        normalizer = CharacterMap(_plain)
        aligner = _Aligner(criteria, *tables)
        for rows, texts in iter_text_slices(batches):
            if matches := list(
                aligner.leaks(_HashedTexts(texts, normalizer, criteria.seed_words))
            ):
                row_idx, item_idx, *match_arrays = map(pa.array, zip(*matches))
                yield pa.record_batch(
                    [
                        rows["doc_id"].take(row_idx),
                        rows["text_hash"].take(row_idx),
                        item_ids.take(item_idx),
                        *match_arrays,
                    ],
                    output_cols,
                )

    match_schema = StructType.fromDDL("score double, start long, end long")
    schema = StructType(
        [
            docs.schema["doc_id"],
            docs.schema["text_hash"],
            items.schema["item_id"],
            *match_schema,
        ]
    )
    output_cols = schema.names
    return docs.mapInArrow(search_partition, schema)


def _plain(character: str) -> str:
    normalized = unicodedata.normalize("NFKC", character).casefold()[0]
    return normalized if unicodedata.category(normalized)[0] in "LMN" else " "


class _HashedTexts:
    """Word and n-gram hashes for a batch of texts, stored in flat arrays."""

    def __init__(self, texts: pa.Array, normalizer: CharacterMap, n: int):
        self._plain = [
            normalizer(code_points(text)).tobytes().decode("utf-32-le")
            for text in as_strings(texts)
        ]
        self._n = n
        self.hashes, self.offsets = word_hashes([text.encode() for text in self._plain])
        self.ngrams = ngram_hashes(self.hashes, n)

    def cut_into_pieces(self, max_words: int) -> np.ndarray:
        """Split long texts in place into pieces with 50% overlap. Returns each piece's source text index."""
        lengths = np.diff(self.offsets)
        num_halves = 2 * -(-lengths // max_words)
        counts = np.maximum(num_halves - 1, 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        start, stop = (
            self.offsets[text_idx] + half * lengths[text_idx] // num_halves[text_idx]
            for half in (piece_idx, piece_idx + 2)
        )
        self.hashes, self.offsets = self.hashes[
            concat_ranges(start, stop - start)
        ], lengths_to_offsets(stop - start)
        self.ngrams = ngram_hashes(self.hashes, self._n)
        return text_idx

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def whole(self, positions: np.ndarray) -> np.ndarray:
        """Filter out positions whose n-gram crosses a text boundary."""
        return positions[
            positions + self._n <= self.offsets[self.text_at(positions) + 1]
        ]

    def characters(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Convert the word range ``[start, stop)`` to character offsets within its text."""
        words = list(
            islice(
                re.finditer("[^ ]+", self._plain[text_idx]),
                start - self.offsets[text_idx],
                stop - self.offsets[text_idx],
            )
        )
        return words[0].start(), words[-1].end()


class _HashTable:
    """A sorted hash array with a bitmap prefilter that rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._slots(hashes)] = True

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of hashes that pass the prefilter, which has false positives but no false negatives."""
        return np.flatnonzero(self._maybe.take(self._slots(hashes)))

    def look_up(
        self, hashed_texts: _HashedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, first entry index and entry count of each n-gram found in the table."""
        positions = hashed_texts.whole(self.candidates(hashed_texts.ngrams))
        start, stop = (
            np.searchsorted(self._hashes, hashed_texts.ngrams[positions], side)
            for side in ("left", "right")
        )
        return (
            positions[start < stop],
            start[start < stop],
            (stop - start)[start < stop],
        )

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class _Aligner:
    """Aligns the item pieces in one block against the candidate passages around their seed hits."""

    def __init__(self, criteria: LeakCriteria, seeds: np.ndarray, *tables: np.ndarray):
        self._table = _HashTable(seeds)
        self._seeded, self._words, self._offsets, self._owners = tables
        sizes = np.diff(self._offsets)
        self._needed = np.array(
            [criteria.least_points(size) for size in sizes.tolist()]
        )
        self._vocabulary = _HashTable(
            np.unique(self._by_piece(self._words, np.arange(len(sizes)), sizes))
        )

    def leaks(
        self, hashed_texts: _HashedTexts
    ) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield ``(text index, item index, score, start, end)`` for each leak."""
        exact_matches = set()
        for text_idx, piece_idx, start, stop in self._passages(hashed_texts):
            if (pair := (text_idx, int(self._owners[piece_idx]))) in exact_matches:
                continue
            piece = self._words[self._offsets[piece_idx] : self._offsets[piece_idx + 1]]
            passage = hashed_texts.hashes[start:stop]
            threshold = self._needed[piece_idx]
            passage_words = set(passage.tolist())
            if MATCH * sum(map(passage_words.__contains__, piece.tolist())) < threshold:
                continue
            raw_score, piece_end, passage_end = align(piece, passage)
            if raw_score >= threshold:
                length = align(piece[:piece_end][::-1], passage[:passage_end][::-1])[2]
                if (score := raw_score / (MATCH * len(piece))) == 1:
                    exact_matches.add(pair)
                yield *pair, score, *hashed_texts.characters(
                    text_idx, start + passage_end - length, start + passage_end
                )

    def _passages(
        self, hashed_texts: _HashedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate passages spanning three piece lengths on each side of a seed hit, merging overlaps.

        One match offsets the penalty of two insertions, so no alignment can extend further.
        """
        hits, first_entries, counts = self._table.look_up(hashed_texts)
        for low, high in chunk_by_weight(counts, _SEED_BATCH_SIZE):
            positions = np.repeat(hits[low:high], counts[low:high])
            piece_idx = self._seeded[
                concat_ranges(first_entries[low:high], counts[low:high])
            ]
            positions, piece_idx = np.stack([positions, piece_idx])[
                :, np.argsort(piece_idx, kind="stable")
            ]
            text_idx = hashed_texts.text_at(positions)
            radius = 3 * (self._offsets[piece_idx + 1] - self._offsets[piece_idx])
            start = np.maximum(positions - radius, hashed_texts.offsets[text_idx])
            stop = np.minimum(positions + radius, hashed_texts.offsets[text_idx + 1])
            group_starts = np.flatnonzero(
                np.r_[
                    True, (piece_idx[1:] != piece_idx[:-1]) | (start[1:] >= stop[:-1])
                ]
            )
            merged = np.stack(
                [
                    text_idx[group_starts],
                    piece_idx[group_starts],
                    start[group_starts],
                    np.maximum.reduceat(stop, group_starts),
                ]
            )
            for begin, end in chunk_by_weight(merged[3] - merged[2], _WORD_BATCH_SIZE):
                passages = merged[:, begin:end]
                yield from zip(
                    *passages[:, self._promising(hashed_texts, *passages[1:])].tolist()
                )

    def _promising(
        self,
        hashed_texts: _HashedTexts,
        piece_idx: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of passages whose score upper bound meets the threshold.

        The bound assumes that every word shared with the piece aligns, so the other passages are safe to prune.
        """
        lengths = stop - start
        penalty = min(MISMATCH, GAP)
        shared_positions = self._vocabulary.candidates(
            self._by_piece(
                hashed_texts.hashes[concat_ranges(start, lengths)], piece_idx, lengths
            )
        )
        passage_idx = np.repeat(np.arange(len(piece_idx)), lengths)[shared_positions]
        # Offset each passage by more than any passage can score, so the running minimum resets between passages.
        prefix_scores = (
            (MATCH + penalty) * np.arange(len(shared_positions))
            - penalty * shared_positions
            - 2 * MATCH * lengths.max() * passage_idx
        )
        upper_bounds = MATCH + prefix_scores - np.minimum.accumulate(prefix_scores)
        return np.unique(
            passage_idx[upper_bounds >= self._needed[piece_idx[passage_idx]]]
        )

    @staticmethod
    def _by_piece(
        hashes: np.ndarray, piece_idx: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Combine each word hash with its piece index to form a composite key."""
        return combine_hashes(hashes, np.repeat(piece_idx.astype(np.uint64), lengths))
