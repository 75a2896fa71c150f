"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on text normalized to undo obfuscation."""

import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    rtrim,
    sequence,
    transform,
    xxhash64,
)

from wardline.llm.batches import (
    CharacterMap,
    as_strings,
    code_points,
    map_texts,
    collapse_spaces,
    iter_text_slices,
)
from wardline.llm.sampling import hashed_sample
from wardline.llm.toxicity_lexicon import (
    ENGLISH_LEXICON,
    HOMOGLYPHS,
    LEETSPEAK_SUBSTITUTIONS,
    Lexicon,
)

# Hit rates are per this many words. It is also added to each word count to smooth the rates of short texts.
UNIT_WORDS = 100
# Cap each term's hit rate, so a mild word repeated throughout a page does not inflate the score.
MAX_HIT_RATE = 2

_SCORE_COLUMNS = {
    "score": "double",
    "n_words": "long",
    "hits": "array<struct<term: string, count: int>>",
}
_HITS_TYPE = pa.list_(pa.struct([("term", pa.string()), ("count", pa.int32())]))
_STEM_LENGTHS = (3, 10)
_CLEAR_RATIO, _CLEAR_WEIGHT = 30, 10.0
_INVISIBLE = "\0"


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_words`` and lexicon ``hits``, retaining only the ``keep`` input columns if given.

    The score is the logistic function of the weighted hits per hundred words, computed on the untruncated
    text. Null or empty texts have no hits and get the minimum score. Duplicate rows are scored independently.
    """
    return map_texts(docs, lambda: _LexiconMatcher(lexicon).score, _SCORE_COLUMNS, keep)


def with_labels(
    docs: DataFrame, labels: DataFrame, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each labelled document. Conflicting labels resolve to 1.

    Label tables of up to ``max_broadcast_rows`` rows are broadcast to avoid shuffling the text. Larger
    tables use a regular join, with the same result.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = (
        broadcast(doc_labels) if labels.count() <= max_broadcast_rows else doc_labels
    )
    return (
        docs.select("doc_id", "text").join(doc_labels, "doc_id").select("text", "toxic")
    )


def fit_lexicon(
    labelled: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_terms: int = 500_000,
    max_examples: int = 50_000,
    penalty: float = 0.3,
) -> Lexicon:
    """Extend and reweight a lexicon to predict ``toxic`` (0 or 1) from ``text``.

    Words and stems are counted over all labelled rows, and those strongly associated with the toxic class
    become candidates. Every task holds them in memory, so exceeding ``max_terms`` raises a ``ValueError``.
    Weights are then fitted by logistic regression on a hash-based sample of at most ``max_examples`` rows,
    regularized towards their initial values with strength ``penalty``. Unlabelled rows are ignored. If
    either class is missing, ``base_lexicon`` is returned.
    """
    labelled = labelled.filter("toxic IS NOT NULL").select(
        "text", (col("toxic").cast("int") == 1).alias("toxic")
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_lexicon
    candidates = _select_candidate_terms(
        labelled, class_counts[True] / sum(class_counts.values()), max_terms
    )
    new_terms = [
        term
        for term in candidates
        if not any(
            known == term or _stem_matches(known, term)
            for known in base_lexicon.weights
        )
    ]
    # Give strongly predictive terms a non-zero initial weight. Otherwise the fit would drop
    # those that co-occur with a more frequent term.
    strong_threshold = max(_CLEAR_RATIO, max(candidates.values(), default=0) / 10)
    new_weights = {
        term: _CLEAR_WEIGHT if candidates[term] >= strong_threshold else 0.0
        for term in new_terms
    }
    extended_lexicon = replace(
        base_lexicon, weights={**base_lexicon.weights, **new_weights}
    )

    scored = score_toxicity(
        labelled.withColumn("lot", xxhash64("text")),
        extended_lexicon,
        keep=["toxic", "lot"],
    )
    examples = hashed_sample(
        scored, ["lot", "toxic"], max_examples, total=sum(class_counts.values())
    )
    weights, bias = _fit_weights(examples.toArrow(), extended_lexicon, penalty)
    return Lexicon(
        {
            term: float(weight)
            for term, weight in zip(extended_lexicon.weights, weights)
            if weight
        },
        base_lexicon.exceptions,
        bias,
    )


class _TextNormalizer:
    """Normalizes text to lowercase words delimited by single spaces, undoing homoglyphs and leetspeak."""

    def __init__(self):
        self._plain = CharacterMap(self._plain_character)
        self._substitute = np.zeros(256, np.uint8)
        self._substitute[list(map(ord, LEETSPEAK_SUBSTITUTIONS))] = list(
            map(ord, LEETSPEAK_SUBSTITUTIONS.values())
        )

    def __call__(self, strings: Sequence[str]) -> list[str]:
        codes = self._plain(code_points("".join(f" {string}  " for string in strings)))
        codes[
            np.cumsum([len(string) + 3 for string in strings], dtype=np.int64) - 1
        ] = ord("\n")
        if not codes.all():
            codes = codes[codes != ord(_INVISIBLE)]
        self._restore_letters(codes)
        return collapse_spaces(codes).tobytes().decode("utf-32-le").split("\n")[:-1]

    def _restore_letters(self, codes: np.ndarray) -> None:
        """Decode leetspeak in place, only within words, so numbers and runs of symbols do not become letters."""
        idx = np.flatnonzero((codes > ord(" ")) & (codes < ord("a")))
        idx = idx[self._substitute[codes[idx]] > 0]
        is_run_start = np.diff(idx, prepend=-2) > 1
        is_run_end = np.diff(idx, append=len(codes) + 2) > 1
        run_ids = np.cumsum(is_run_start) - 1
        run_start = idx[is_run_start][run_ids]
        run_end = idx[is_run_end][run_ids]
        is_symbol = (codes[idx] == ord("@")) | (codes[idx] == ord("$"))
        ends_word = (codes[run_start - 1] >= ord("a")) & (
            ~is_symbol | (run_end - run_start < 2)
        )
        in_word = (codes[run_end + 1] >= ord("a")) | ends_word
        codes[idx] = np.where(
            in_word,
            self._substitute[codes[idx]],
            np.where(is_symbol, ord(" "), codes[idx]),
        )

    @staticmethod
    def _plain_character(character: str) -> str:
        if unicodedata.category(character) == "Cf" or 0x300 <= ord(character) <= 0x36F:
            return _INVISIBLE
        normalized = unicodedata.normalize("NFKC", character).lower()[0]
        if (
            normalized in LEETSPEAK_SUBSTITUTIONS
            or unicodedata.category(normalized)[0] in "LMN"
        ):
            return HOMOGLYPHS.get(normalized, normalized)
        return " "


class _LexiconMatcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._fold = _TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        entries = [
            *((term, term) for term in lexicon.weights),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]
        for (entry, term), normalized in zip(
            entries, self._fold([entry for entry, _ in entries])
        ):
            pattern = normalized.rstrip() if entry.endswith("*") else normalized
            if pattern.strip():
                self._automaton.add_word(pattern, (term, len(pattern)))
        # "1" is normalized to "i" but can also stand for "l", so add that variant of each pattern.
        for pattern, payload in list(self._automaton.items()):
            if (variant := pattern.replace("l", "i")) not in self._automaton:
                self._automaton.add_word(variant, payload)
        self._automaton.make_automaton()

    def score(self, texts: pa.Array) -> list[pa.Array]:
        normalized = self._fold(as_strings(texts))
        hits = [sorted(self._hits(text).items()) for text in normalized]
        word_counts = np.array([text.count(" ") - 1 for text in normalized])
        weighted_sums = [
            sum(
                self._lexicon.weights[term] * _capped_hit_rate(count, num_words)
                for term, count in doc_hits
            )
            for doc_hits, num_words in zip(hits, word_counts)
        ]
        scores = _logistic(self._lexicon.bias + np.array(weighted_sums, float))
        return [pa.array(scores), pa.array(word_counts), pa.array(hits, _HITS_TYPE)]

    def _hits(self, text: str) -> Counter:
        matches = list(self._automaton.iter(text)) if len(self._automaton) else []
        exception_spans = [
            (end, end - length) for end, (term, length) in matches if term is None
        ]
        # Matches are sorted by end offset, so one binary search finds the earliest start
        # among the exceptions that end at or after a hit.
        min_starts = [
            *accumulate(
                (start for _, start in reversed(exception_spans)),
                min,
                initial=len(text),
            )
        ][::-1]
        return Counter(
            term
            for end, (term, length) in matches
            if term is not None
            and min_starts[bisect_left(exception_spans, (end,))] > end - length
        )


def _select_candidate_terms(
    labelled: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return non-overlapping words and stems strongly associated with toxic texts, with their log-likelihood ratios."""
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    words = (
        labelled.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(*sums)
    )
    lengths = F.filter(
        sequence(*map(lit, _STEM_LENGTHS)), lambda length: length <= F.length("word")
    )
    stems = transform(lengths, lambda length: concat(left("word", length), lit("*")))
    terms = (
        words.withColumn("term", explode(array_append(stems, col("word"))))
        .groupBy("term")
        .agg(*sums)
    )

    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * log(toxic_rate / base_rate) + coalesce(
        clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    candidates = terms.filter((toxic >= 3) & (toxic_rate > base_rate**0.5)).select(
        "term", llr.alias("ratio")
    )
    sort_keys = col("ratio").desc(), F.length(rtrim("term", lit("*"))).desc(), "term"
    # Overlapping terms share their shortest stem, so partitioning by it co-locates them.
    partitioned = candidates.repartition(
        left("term", lit(_STEM_LENGTHS[0]))
    ).sortWithinPartitions(*sort_keys)
    selected = (
        partitioned.mapInArrow(_drop_overlapping_terms, candidates.schema)
        .orderBy(*sort_keys)
        .limit(max_terms + 1)
        .collect()
    )
    if len(selected) > max_terms:
        raise ValueError(
            f"More than {max_terms:,} terms lean towards toxic texts; raise max_terms to learn them all"
        )
    return dict(selected)


def _drop_overlapping_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop each term that subsumes, or is subsumed by, a previously selected term."""
    selected, excluded_stems = set(), set()
    for batch in batches:
        terms = batch["term"].to_pylist()
        for term in terms:
            stems = {
                term[:length] + "*"
                for length in range(_STEM_LENGTHS[0], _STEM_LENGTHS[1] + 1)
            }
            if term not in excluded_stems and selected.isdisjoint(stems):
                selected.add(term)
                excluded_stems |= stems
        yield batch.filter(pa.array([term in selected for term in terms], pa.bool_()))


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalize = _TextNormalizer()
    for batch, texts in iter_text_slices(batches, 2 << 20):
        words = pa.array(
            [list(set(text.split())) for text in normalize(as_strings(texts))],
            pa.list_(pa.string()),
        )
        is_toxic = batch["toxic"].take(words.value_parent_indices())
        occurrences = pa.table(
            {"word": words.flatten(), "toxic": is_toxic, "clean": pc.invert(is_toxic)}
        )
        counts = occurrences.group_by("word", use_threads=False).aggregate(
            [("toxic", "sum"), ("clean", "sum")]
        )
        columns = [
            counts["word"],
            counts["toxic_sum"].cast("int64"),
            counts["clean_sum"].cast("int64"),
        ]
        yield from pa.table(columns, names=occurrences.column_names).to_batches()


def _fit_weights(
    examples: pa.Table, lexicon: Lexicon, penalty: float, num_epochs: int = 40
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and an elastic-net penalty by coordinate descent.

    The L1 penalty drops spuriously correlated terms, and the L2 penalty spreads weight across co-occurring terms.
    """
    hits = examples["hits"].combine_chunks()
    row_ids = hits.value_parent_indices().to_numpy()
    term_ids = pc.index_in(
        hits.flatten().field("term"), pa.array(list(lexicon.weights), pa.string())
    ).to_numpy()
    hit_rates = _capped_hit_rate(
        hits.flatten().field("count").to_numpy(),
        examples["n_words"].to_numpy()[row_ids],
    )
    hits_by_term = np.split(
        np.argsort(term_ids, kind="stable"), np.cumsum(np.bincount(term_ids))[:-1]
    )
    sparse_columns = [
        (term_id, row_ids[idx], hit_rates[idx])
        for term_id, idx in enumerate(hits_by_term)
        if len(idx)
    ]

    labels = examples["toxic"].to_numpy()
    prior = np.array(list(lexicon.weights.values()), float)
    weights, bias = prior.copy(), lexicon.bias
    weighted_sums = np.bincount(
        row_ids, weights[term_ids] * hit_rates, len(labels)
    ).astype(float)
    for _ in range(num_epochs):
        for term_id, rows, rates in sparse_columns:
            probs = _logistic(bias + weighted_sums[rows])
            hessian = (probs * (1 - probs)) @ rates**2
            neg_gradient = (
                hessian * (weights[term_id] - prior[term_id])
                + (labels[rows] - probs) @ rates
            )
            target_weight = max(
                prior[term_id]
                + np.sign(neg_gradient)
                * max(abs(neg_gradient) - penalty, 0)
                / (hessian + penalty / 10),
                0,
            )
            step = min(max(target_weight - weights[term_id], -1), 2)
            weights[term_id] += step
            weighted_sums[rows] += step * rates
        probs = _logistic(bias + weighted_sums)
        bias += float(
            np.clip((labels - probs).sum() / ((probs * (1 - probs)).sum() + 1), -1, 1)
        )
    return weights, bias


def _capped_hit_rate(hit_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.minimum(
        hit_counts * (UNIT_WORDS / (word_counts + UNIT_WORDS)), MAX_HIT_RATE
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
