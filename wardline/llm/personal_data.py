"""Personal data (PII) detection using weak supervision and only built-in functions.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation over the votes
of the whole corpus estimates each labeler's reliability, and its posteriors train the final span
classifier. Scanning needs no shuffle, because spans are processed within their document's row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    exp,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    transform,
    upper,
    when,
)

from wardline.functions.columns import let
from wardline.llm.personal_data_kinds import ENTITY_TYPES, EntityType
from wardline.llm.sampling import hashed_sample
from wardline.llm.spans import nested_literal, find_spans, replace_spans, sanitized_text
from wardline.llm.weak_supervision import estimate_reliabilities, fit_span_weights
from wardline.sources.scratch import interim_tables

LABELERS = ("regex", "gazetteer", "context")

_NUM_HASHED_FEATURES = 1024
_FEATURES_PER_SPAN = 6


@dataclass(frozen=True)
class SpanModel:
    """Reliabilities of the ``LABELERS`` and span classifier weights, keyed by entity type."""

    reliabilities: Mapping[str, Sequence[float]]
    weights: Mapping[str, Sequence[float]]


def fit_span_model(docs: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Fit a model from labeler votes on all candidate spans in ``docs``; no ground-truth labels are needed.

    Reliabilities are estimated from the counts of all vote patterns (at most 27 per entity type). The classifier is
    fitted on a hash-based sample of at most ``max_examples`` distinct spans. Types without candidates keep their prior.
    """
    spans_df = docs.select(
        inline(transform(_candidate_spans(sanitized_text()), _with_span_features))
    )
    with interim_tables(docs.sparkSession) as save:
        span_counts_df = save(
            spans_df.groupBy("kind", "votes", "features").agg(count("*").alias("n"))
        )
        vote_patterns = sorted(
            span_counts_df.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
        )
        examples = hashed_sample(
            span_counts_df, ["kind", "votes", "features"], max_examples
        ).collect()

    def build_matrix(
        rows: list, entity_type: EntityType, column: str, width: int
    ) -> np.ndarray:
        return np.array(
            [row[column] for row in rows if row.kind == entity_type.name], np.int64
        ).reshape(-1, width)

    reliabilities, weights = {}, {}
    for entity_type in ENTITY_TYPES:
        labeler_reliabilities = estimate_reliabilities(
            build_matrix(vote_patterns, entity_type, "votes", len(LABELERS)),
            build_matrix(vote_patterns, entity_type, "n", 1).ravel(),
        )
        votes = build_matrix(examples, entity_type, "votes", len(LABELERS))
        features = build_matrix(examples, entity_type, "features", _FEATURES_PER_SPAN)
        reliabilities[entity_type.name] = labeler_reliabilities.tolist()
        weights[entity_type.name] = (
            fit_span_weights(
                votes, features, labeler_reliabilities, _NUM_HASHED_FEATURES
            )
            .round(4)
            .tolist()
        )
    return SpanModel(reliabilities, weights)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``probability``, ``certain``), ordered by entity type and position.

    Positions are zero-based code point offsets, and spans of different types may overlap. Valid emails, IP
    addresses, card numbers and international phone numbers are ``certain`` and always kept; other
    types need a probability of at least 0.5. Texts are scanned without truncation, null or empty texts have
    no spans, and duplicate rows are preserved.
    """
    return docs.withColumn("spans", _accepted_spans(sanitized_text(), model))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span with a tag such as ``[EMAIL]``. Null texts and texts without spans are unchanged."""

    def redact(text: Column) -> Column:
        return let(
            _accepted_spans(text, model),
            lambda spans: replace_spans(text, spans, _redaction_tag),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), let(sanitized_text(), redact))
    )


def _redaction_tag(span: Column) -> Column:
    return concat(lit("["), upper(span["kind"]), lit("]"))


def _accepted_spans(text: Column, model: SpanModel) -> Column:
    def score_span(span: Column, weights: Column) -> Column:
        vote_logit = sum(
            (
                span["votes"][index] * weights[1 + index]
                for index in range(len(LABELERS))
            ),
            weights[0],
        )
        logit = aggregate(
            span["features"],
            vote_logit,
            lambda acc, feature: acc + weights[1 + len(LABELERS) + feature],
        )
        probability = (1 / (1 + exp(-logit))).alias("probability")
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            probability,
            span["certain"].alias("certain"),
        )

    weights_by_type = nested_literal(dict(model.weights), "map<string, array<double>>")
    spans = transform(_candidate_spans(text), _with_span_features)
    spans = transform(
        spans,
        lambda span: let(
            weights_by_type[span["kind"]], lambda weights: score_span(span, weights)
        ),
    )
    return F.filter(spans, lambda span: span["certain"] | (span["probability"] >= 0.5))


def _candidate_spans(text: Column) -> Column:
    """Extract candidate spans for every entity type, with their labeler votes."""
    triggers = list(dict.fromkeys(entity_type.trigger for entity_type in ENTITY_TYPES))

    def extract_entity_spans(
        entity_type: EntityType, prefiltered_text: Column
    ) -> Column:
        def add_votes(span: Column) -> Column:
            votes = array(
                entity_type.regex.vote(span["value"]),
                entity_type.gazetteer.vote(span["value"]),
                entity_type.context.vote(span["before"]),
            )
            return struct(
                lit(entity_type.name).alias("kind"),
                lit(entity_type.certain).alias("certain"),
                span.alias("span"),
                votes.alias("votes"),
            )

        spans = find_spans(prefiltered_text, entity_type.pattern)
        return transform(
            (
                F.filter(spans, lambda span: entity_type.admits(span["value"]))
                if entity_type.admits
                else spans
            ),
            add_votes,
        )

    def prefilter_by_trigger(full_text: Column) -> Column:
        return array(
            *(
                (
                    when(full_text.rlike(trigger), full_text).otherwise("")
                    if trigger
                    else full_text
                )
                for trigger in triggers
            )
        )

    return let(
        let(text, prefilter_by_trigger),
        lambda texts: concat(
            *(
                extract_entity_spans(
                    entity_type, texts[triggers.index(entity_type.trigger)]
                )
                for entity_type in ENTITY_TYPES
            )
        ),
    )


def _with_span_features(candidate: Column) -> Column:
    """Add hashed features for a candidate's shape, first and last words, and context words."""
    span = candidate["span"]
    value, before, after = (
        lower(span[field]) for field in ("value", "before", "after")
    )
    features = array(
        regexp_replace(regexp_replace(value, r"\p{L}++", "a"), "[0-9]", "9"),
        regexp_extract(value, r"\p{L}++|[0-9]", 0),
        regexp_extract(reverse(value), r"^\p{L}*+", 0),
        regexp_extract(before, r"(\p{L}++)\P{L}*+$", 1),
        regexp_extract(before, r"(\p{L}++)\P{L}++\p{L}++\P{L}*+$", 1),
        regexp_extract(after, r"\p{L}++", 0),
    )
    hashed_features = transform(
        features,
        lambda feature, index: pmod(F.hash(index, feature), lit(_NUM_HASHED_FEATURES)),
    )
    passthrough_fields = (
        candidate[name].alias(name) for name in ("kind", "certain", "votes")
    )
    return struct(
        *passthrough_fields,
        span["start"].alias("start"),
        span["end"].alias("end"),
        hashed_features.alias("features"),
    )
