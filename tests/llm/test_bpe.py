"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from wardline.llm.bpe import BpeCodec, decode_ids, encode_texts, default_tokenizer_path

BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\n\t\x0b\x0c\r",
        "a\x1cb\x85c\xa0d\u2003e\u200bf\0",
        "It's THEY'RE 'S 2024, isn't it?!",
        "e\u0301 \u0301é",
    ),
    *(
        "ΟΔΟΣ İstanbul ǅ ß ﬁ",
        "日本語のテキスト 👩\u200d👩\u200d👧 \U0001f600",
        "a</w> </w>",
        "x<|endoftext|><|startoftext|>y <|ENDOFTEXT|>",
    ),
    *(
        "<|endoftext|>",
        "a" * 64,
        "a" * 65,
        "ab" * 5_000,
        "=" * 777,
        "".join(random.Random(0).choices("etaoinshr", k=30_000)),
    ),
]


@pytest.fixture(
    scope="module",
    params=[default_tokenizer_path(), BYTE_TOKENIZER],
    ids=["word", "byte"],
)
def both(request):
    return BpeCodec(Path(request.param).read_text()), Tokenizer.from_file(request.param)


def assert_matches_reference(
    codec: BpeCodec, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    actual = codec.encode(pa.array(texts))
    assert actual.to_pylist() == expected
    assert codec.decode(actual).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_edge_cases_match_reference_batched_and_individually(both):
    for texts in (EDGE_CASE_TEXTS, *([text] for text in EDGE_CASE_TEXTS)):
        assert_matches_reference(*both, texts)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("the ing's\n.É1"), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference(both, texts):
    assert_matches_reference(*both, texts)


def test_european_characters_match_reference_in_words_and_around_punctuation(both):
    characters = map(chr, range(0x600))
    assert_matches_reference(
        *both,
        [
            f"{char} {char * 2}. A{char}, {char}b?! .{char} a.{char}"
            for char in characters
        ],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x540) | st.sampled_from(" .,;:!?'")),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_european_text_matches_reference(both, texts):
    assert_matches_reference(*both, texts)


def test_matches_alphabetic_special_token_inside_word():
    reference = Tokenizer.from_file(default_tokenizer_path())
    reference.add_special_tokens(["MASK", "?!?!?!?!"])
    assert_matches_reference(
        BpeCodec(reference.to_str()),
        reference,
        ["unMASKed MASK. mask Mask", "what?!?!?!?! no?!"],
    )


def test_splits_words_between_unmergeable_bytes(both):
    _, is_segment_start = both[0].cuts(["the", "a~b"])
    assert is_segment_start.tolist() == [True, False, False, True, True, True]


def test_dataframe_encode_decode_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, "twice"),
        (None, "twice"),
        (99, None),
    ]
    encoded = encode_texts(
        with_conflicting_columns(create_df(spark, "doc_id long, text string", rows)),
        BYTE_TOKENIZER,
    )
    decoded = decode_ids(encoded, BYTE_TOKENIZER).select("doc_id", "decoded", "score")
    assert_rows(decoded, [(doc_id, text or "", "mine") for doc_id, text in rows])


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([320, None, -1, 10**6, 321],)]
    )
    assert_rows(
        decode_ids(df, default_tokenizer_path()).select("decoded"),
        [("",), ("",), ("a</w> b</w>",)],
    )


def test_handles_empty_input(spark):
    assert (
        encode_texts(
            create_documents_df(spark, []), default_tokenizer_path(), with_decoded=True
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(
            {**json.loads(Path(BYTE_TOKENIZER).read_text()), "pre_tokenizer": None}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(create_documents_df(spark, []), str(tmp_path / "other.json"))
