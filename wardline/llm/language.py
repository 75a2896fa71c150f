"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wardline.functions.columns import named
from wardline.llm.batches import (
    CharacterMap,
    Kernel,
    as_strings,
    code_points,
    map_texts,
    collapse_spaces,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 17

# The extra row is a sentinel for n-grams that extend past the end of their text.
_NUM_HASH_ROWS = (1 << HASH_BITS) + 1
_WINDOW_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log likelihoods per n-gram hash (row) and language (column)."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(
    docs: DataFrame, smoothing: float = 0.1, max_languages: int = 128
) -> LanguageModel:
    """Fit a model on the n-gram counts of the full text of every row with a ``lang`` label.

    Counts are pre-aggregated per task, so each task emits at most one matrix. The model takes about 1 MB per
    language; exceeding ``max_languages`` raises ``ValueError``. Without labelled texts, it has no languages.
    """
    labelled_df = docs.select("text", "lang").dropna()
    language_counts = sorted(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"lang holds more than {max_languages} values")
    languages = [language for language, _ in language_counts]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = CharacterMap(_fold)
        counts = np.zeros(_NUM_HASH_ROWS * len(languages), np.int64)
        for batch, texts in iter_text_slices(batches):
            language_indices = pc.index_in(
                batch["lang"], pa.array(languages)
            ).to_numpy()
            for text_indices, offsets, hashes in _ngram_windows(
                as_strings(texts), normalizer
            ):
                np.add.at(
                    counts,
                    (
                        hashes * len(languages)
                        + np.repeat(language_indices[text_indices], np.diff(offsets))
                    ).ravel(),
                    1,
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    totals = (
        labelled_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((_NUM_HASH_ROWS, len(languages)), smoothing)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    log_likelihoods = np.log(counts / counts[:-1].sum(axis=0))
    log_likelihoods[-1] = 0
    doc_counts = np.array([count for _, count in language_counts], float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability, ``score``. If given, ``keep`` selects the input columns to retain.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Texts are processed in windows without truncation,
    and duplicate rows are preserved.
    """
    languages = model.languages
    log_priors = model.log_priors
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def create_kernel() -> Kernel:
        normalizer = CharacterMap(_fold)
        labels = pa.array([*languages, UNDETERMINED])

        def predict(texts: pa.Array) -> list[pa.Array]:
            strings = as_strings(texts)
            label_indices = np.full(len(strings), len(languages))
            scores = np.zeros(len(strings))
            if languages:
                log_likelihood_sums = np.zeros((len(strings), len(languages)))
                for text_indices, offsets, hashes in _ngram_windows(
                    strings, normalizer
                ):
                    for hash_row in hashes:
                        log_likelihood_sums[text_indices] += np.add.reduceat(
                            log_likelihoods_bc.value.take(hash_row, axis=0),
                            offsets[:-1],
                        )
                # Each character is counted once per n-gram length, so rescale to avoid overconfident scores.
                log_joint = log_priors + log_likelihood_sums / MAX_NGRAM_LENGTH
                has_letters = np.array(
                    [any(map(str.isalpha, string)) for string in strings]
                )
                label_indices[has_letters] = log_joint.argmax(axis=1)[has_letters]
                scores[has_letters] = (
                    1
                    / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
                        axis=1
                    )[has_letters]
                )
            return [labels.take(label_indices), pa.array(scores)]

        return predict

    return map_texts(
        docs, create_kernel, {"lang_pred": "string", "score": "double"}, keep
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns."""
    packed_df = docs.select(
        "text", struct(*map(named, docs.drop("text").columns), lit(0)).alias("others")
    )
    identified_df = identify_languages(packed_df, model).filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return identified_df.select("text", "others.*").select(*map(named, docs.columns))


def _fold(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _ngram_windows(
    strings: list[str], normalizer: CharacterMap
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse n-gram count matrix of ``strings`` in windows of bounded size.

    Each window is a tuple of the indices of its texts, their boundary offsets, and the n-gram hashes
    by length (row) and position (column).
    """
    codes = normalizer(code_points("".join(f" {string}  " for string in strings)))
    codes[np.cumsum([len(string) + 3 for string in strings]) - 1] = 0
    codes = collapse_spaces(codes)
    end_offsets = np.flatnonzero(codes == 0) + 1
    codes = np.pad(codes, (0, MAX_NGRAM_LENGTH))
    for start in range(0, end_offsets[-1], _WINDOW_SIZE):
        stop = min(start + _WINDOW_SIZE, end_offsets[-1])
        first_text, last_text = np.searchsorted(
            end_offsets, [start, stop - 1], side="right"
        )
        hashes = np.empty((MAX_NGRAM_LENGTH, stop - start), np.intp)
        rolling_hash = np.ones(stop - start, np.uint32)
        is_past_end = np.zeros(stop - start, bool)
        for length in range(MAX_NGRAM_LENGTH):
            next_codes = codes[start + length : stop + length]
            rolling_hash = (
                rolling_hash ^ (rolling_hash >> np.uint32(15)) ^ next_codes
            ) * np.uint32(0x9E3779B1)
            is_past_end |= next_codes == 0
            hashes[length] = rolling_hash >> np.uint32(32 - HASH_BITS)
            hashes[length, is_past_end] = _NUM_HASH_ROWS - 1
        yield np.arange(first_text, last_text + 1), np.r_[
            start, end_offsets[first_text:last_text], stop
        ] - start, hashes
