"""Queries that run each operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from wardline.llm.bpe import encode_texts, default_tokenizer_path
from wardline.llm.decontamination import contamination_report
from wardline.llm.language import fit_language_model, identify_languages
from wardline.llm.near_duplicates import find_near_duplicates
from wardline.llm.personal_data import find_personal_data, fit_span_model
from wardline.llm.personal_data_kinds import ENTITY_TYPES
from wardline.llm.toxicity import fit_lexicon, score_toxicity, with_labels
from wardline.llm.vector_search import nearest_neighbours, tune_index
from wardline.llm.web_archive import (
    archive_pages,
    base32,
    parse_page_id,
    read_archive,
    warc_field,
)
from wardline.sources.scratch import interim_tables, new_scratch_folder
from wardline.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The third marked ``held_out`` is excluded when fitting the lexicon."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(1, of=3).alias("held_out")
    )
    train_df = with_labels(
        docs.filter(~col("held_out")), read_table(spark, data_dir, "labels")
    )
    with interim_tables(spark) as materialize:
        lexicon = fit_lexicon(materialize(train_df))
    scored = score_toxicity(docs, lexicon, keep=["doc_id", "held_out"])
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        predicted,
        array_join("hits.term", ",").alias("terms"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the web pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = archive_dir or new_scratch_folder(spark, "web-archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir).withColumn("sha1", sha1("payload"))
    return records.select(
        parse_page_id(warc_field("record", "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        base32(col("sha1")).alias("payload_digest"),
        warc_field("record", "WARC-Type").alias("record_type"),
        parse_page_id(warc_field("record", "WARC-Refers-To")).alias("refers_to"),
        length("record").cast("long").alias("record_bytes"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or edited copy of a benchmark item."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), vectors, tune_index(vectors)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.certain
        ),
        sha2(format_spans(F.filter("spans", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. The quarter marked ``held_out`` is excluded when fitting the model."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    return identify_languages(
        docs,
        fit_language_model(docs.filter(~col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs,
        tokenizer_file or default_tokenizer_path(),
        keep=["doc_id"],
        with_decoded=True,
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so other tools can reproduce the split. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
