"""Tests for the corpus pipeline stages and the digest queries. All PII is synthetic."""

import hashlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_personal_data import REFERENCE_RULES, plain_spans
from tests.support import assert_rows, create_df, collect_sorted_rows
from wardline.llm import queries
from wardline.llm.bpe import default_tokenizer_path
from wardline.sources.scratch import materialize
from wardline.sources.tables import read_table

ORIGINAL = generate_text("original", 200)
ITEM = generate_text("item", 30)
TEXTS = [
    ORIGINAL,
    ORIGINAL,
    replace_random_words(ORIGINAL, 0, 2),
    None,
    "1 + 1",
    f"{generate_text(5, 50)} {replace_random_words(ITEM, 0, 3)}",
    "é, write to ann@mail.example at 10.0.0.1",
    generate_text(7, 50_000),
]


def write_corpus(spark, output_dir, texts) -> str:
    rows = [
        (n, text, "xx" if n else None, None, text and len(text))
        for n, text in enumerate(texts)
    ]
    docs_df = create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    with_conflicting_columns(docs_df).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_df(spark, "item_id long, text string", [(0, ITEM)]).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)


def test_each_stage_produces_expected_output(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    input_dtypes, docs_df, ids_by_stage = (
        docs_df.dtypes,
        docs_df.union(docs_df.filter("doc_id = 7")),
        [],
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert ids_by_stage == [[0, 1, 2, 5, 6, 7, 7], [0, 5, 6, 7], [0, 6, 7], [0, 6, 7]]

    expected = {0: ORIGINAL, 6: "é, write to [EMAIL] at [IP]", 7: TEXTS[7]}
    assert_rows(
        docs_df.select("doc_id", "text", "n_chars", "score"),
        [(n, text, len(text), "mine") for n, text in expected.items()],
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert_rows(
        encode(spark, docs_df, corpus).select("doc_id", "ids"),
        [(n, tokenizer.encode(text).ids) for n, text in expected.items()],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


def test_token_digests(spark, corpus):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    expected = [
        (
            n,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for n, ids in enumerate(encoded)
    ]
    assert_rows(queries.token_digests(spark, corpus), expected)


def test_personal_data_digests(spark, corpus):
    def build_expected_row(text: str | None) -> tuple:
        spans = plain_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(
                sum(span[0] == pii_type for span in spans)
                for pii_type in REFERENCE_RULES
            ),
            sha256(serialized),
            serialized,
        )

    assert_rows(
        queries.personal_data(spark, corpus),
        [(n, *build_expected_row(text)) for n, text in enumerate(TEXTS)],
    )
