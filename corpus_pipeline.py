"""Corpus preprocessing: language filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages but
the last preserve the input columns. Empty input produces empty output, and extra columns are passed
through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wardline.llm.bpe import encode_texts, default_tokenizer_path
from wardline.llm.decontamination import drop_contaminated
from wardline.llm.language import drop_unidentified, fit_language_model
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.personal_data import fit_span_model, redact_personal_data
from wardline.sources.scratch import interim_tables, materialize
from wardline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every labelled language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID per near-duplicate cluster and one copy of repeated rows."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present. No rows are dropped."""
    redacted = redact_personal_data(docs, fit_span_model(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text. Null text yields no tokens."""
    encoded = encode_texts(
        docs, default_tokenizer_path(), keep=["doc_id"], with_decoded=True
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with interim_tables(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
