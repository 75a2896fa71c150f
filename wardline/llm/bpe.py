"""Byte-level BPE tokenization using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Splitting the text at
those boundaries doesn't affect the result, and yields short, independent fragments that are merged in
vectorized passes and concatenated. Only normalization and pre-tokenization are delegated to the
``tokenizers`` library, because they depend on its Unicode tables. The library is probed once for the
letters that it only lowercases, and words made of those letters take a fast path that bypasses it.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wardline.llm.batches import (
    Kernel,
    as_lists,
    as_strings,
    code_points,
    chunk_by_weight,
    list_offsets,
    map_texts,
    lengths_to_offsets,
)

# Longer fragments are merged with a heap, because vectorized merging needs one pass per merge.
_LONG_FRAGMENT = 64
_NO_MERGE = (1 << 31) - 1
# Words are deduplicated per slice before encoding, so large slices save work. Each is processed in small chunks.
_SLICE_BYTES, _RUN_BYTES = 2 << 20, 1 << 17
# Letters in the Latin, Greek and Cyrillic blocks. None combines with an adjacent letter during normalization.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = ".,;:!?"


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    keep: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text and append its token ``ids`` to the ``keep`` columns (all columns by default).

    The ids match the ``tokenizers`` library's output without truncation, padding or added special tokens.
    A special token that appears literally in a text is encoded as its id. ``with_decoded`` also adds
    ``decoded``, the text decoded from the ids. Null or empty texts have no ids, and duplicate rows are preserved.
    The tokenizer file is read on the driver and must contain a byte-level BPE model.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_file)

    def create_kernel() -> Kernel:
        codec = BpeCodec(tokenizer_broadcast.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)] if with_decoded else [ids]

        return encode

    return map_texts(
        docs,
        create_kernel,
        {"ids": "array<int>", **({"decoded": "string"} if with_decoded else {})},
        keep,
        _SLICE_BYTES,
    )


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists are treated as empty; null and unknown ids are skipped."""
    tokenizer_broadcast = _broadcast_tokenizer(df, tokenizer_file)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(BpeCodec(tokenizer_broadcast.value).decode, batches)

    return df.withColumn("decoded", decode("ids"))


class BpeCodec:
    """Encodes and decodes text columns using a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = _validate_spec(json.loads(tokenizer_json))
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        preprocessor = Tokenizer.from_str(
            json.dumps(
                {
                    **spec,
                    "added_tokens": [],
                    "model": {**model, "vocab": {}, "merges": []},
                }
            )
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._drops_white_space = len(self._words("a \t\n\v\f\rb")) == 2
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split

        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_of = np.zeros(ord(max(alphabet)) + 1, np.uint8)
        self._byte_of[code_points(alphabet)] = np.arange(256)
        self._inner_ids, self._final_ids = (
            np.array([vocabulary[byte + ending] for byte in alphabet])
            for ending in ("", suffix)
        )
        self._joinable = np.zeros((256, 256), bool)
        vocab_bytes, offsets = self._bytes(
            [token.removesuffix(suffix) for token in vocabulary.keys() - self._special]
        )
        in_same_token = ~_start_mask(offsets)[1:]
        self._joinable[
            vocab_bytes[:-1][in_same_token], vocab_bytes[1:][in_same_token]
        ] = True
        self._merges = _MergeTable(model["merges"], vocabulary)
        self._plain_word = self._plain_word_pattern()

        id_to_token = {
            token_id: token
            for token, token_id in {**vocabulary, **self._special}.items()
        }
        self._joins_bytes = spec["decoder"] is not None
        to_bytes = self._token_bytes if self._joins_bytes else str.encode
        self._tokens = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null."""
        unsplit = as_lists(texts, np.arange(len(texts) + 1))
        parts = pc.ascii_split_whitespace(texts) if self._drops_white_space else unsplit
        dict_encoded = parts.flatten().dictionary_encode()
        chunks = chunk_by_weight(
            pc.binary_length(dict_encoded.dictionary).to_numpy(), _RUN_BYTES
        )
        ids = pa.concat_arrays(
            [
                self._encode_parts(dict_encoded.dictionary[start:stop])
                for start, stop in chunks
            ]
        )
        return _concat_lists(ids.take(dict_encoded.indices), list_offsets(parts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode the concatenated token bytes as UTF-8, or join tokens with spaces if there is no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = list_offsets(ids)
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        if self._joins_bytes:
            return pa.array(
                as_strings(pc.binary_join(as_lists(tokens, offsets), b"")), pa.string()
            )
        return pc.binary_join(as_lists(tokens, offsets), b" ").view(pa.string())

    def cuts(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-byte token ids of pre-tokenized words and a mask of fragment starts."""
        return self._fragments(*self._bytes(words))

    def _fragments(
        self, word_bytes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_start = _start_mask(offsets)
        ids = np.where(
            np.roll(is_start, -1),
            self._final_ids[word_bytes],
            self._inner_ids[word_bytes],
        )
        is_start[1:] |= ~self._joinable[word_bytes[:-1], word_bytes[1:]]
        return ids, is_start

    def _encode_words(
        self, word_bytes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids for each word in ``word_bytes``, as delimited by ``offsets``."""
        merged = self._merges.apply(*self._fragments(word_bytes, offsets))
        is_token = merged >= 0
        return as_lists(
            merged[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode each part, using the fast path for plain words and the pre-tokenizer for the remainder."""
        words, punctuation = pc.extract_regex(parts, self._plain_word).flatten()
        remainder = pc.coalesce(punctuation, parts).dictionary_encode()
        word_ids = self._encode_words(
            *_utf8_buffers(pc.utf8_lower(words.fill_null("")))
        )
        remainder_ids = self._split_and_encode(as_strings(remainder.dictionary)).take(
            remainder.indices
        )
        interleaved = np.arange(2 * len(parts)).reshape(2, -1).T.ravel()
        return _concat_lists(
            pa.concat_arrays([word_ids, remainder_ids]).take(interleaved),
            2 * np.arange(len(parts) + 1),
        )

    def _split_and_encode(self, parts: list[str]) -> pa.ListArray:
        special_to_index = {token: index for index, token in enumerate(self._special)}
        word_to_index, indices, offsets = {}, [], [0]
        for part in parts:
            for segment in self._around_special(part):
                if segment in special_to_index:
                    indices.append(special_to_index[segment])
                    continue
                for word in self._words(segment):
                    indices.append(
                        word_to_index.setdefault(
                            word, len(special_to_index) + len(word_to_index)
                        )
                    )
            offsets.append(len(indices))

        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [special_ids, self._encode_words(*self._bytes(list(word_to_index)))]
        )
        return _concat_lists(
            encodings.take(pa.array(indices, pa.int64())), np.array(offsets)
        )

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _plain_word_pattern(self) -> str:
        """Build the fast-path regex: letters that are lowercased but not split, then punctuation that is split off."""

        def pretokenizes_to(text: str, *words: str) -> bool:
            return list(map(self._token_bytes, self._words(text))) == list(
                map(str.encode, words)
            )

        def build_char_pattern(characters: list[str]) -> str:
            safe_chars = "".join(
                sorted(set(characters) - {token[0] for token in self._special})
            )
            return f"[{safe_chars}]*" if safe_chars else ""

        case_pairs = zip(_LETTERS, pc.utf8_lower(_LETTERS).as_py())
        letters = [
            letter
            for letter, lower in case_pairs
            if pretokenizes_to(f"{letter}a{letter * 2}", f"{lower}a{lower * 2}")
        ]
        punctuation = [
            char
            for char in _PUNCTUATION
            if pretokenizes_to(f"a{char}", "a", char) and pretokenizes_to(char, char)
        ]
        return f"^(?P<word>{build_char_pattern(letters)})(?P<stops>{build_char_pattern(punctuation)})$"

    def _bytes(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Convert words in the byte-level alphabet to a flat byte array and word offsets."""
        return self._byte_of[code_points("".join(words))], lengths_to_offsets(
            [len(word) for word in words]
        )

    def _token_bytes(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self._special
            else self._byte_of[code_points(token)].tobytes()
        )


class _MergeTable:
    """Ranked BPE merge rules. The lowest rank is applied first, with ties going to the leftmost pair."""

    def __init__(
        self, merges: Sequence[str | Sequence[str]], vocabulary: dict[str, int]
    ):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._rank = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        # The index returns -1 for a missing pair, which selects the trailing _NO_MERGE sentinel.
        self._keys, self._ranks = pd.Index(list(self._rank), np.int64), np.array(
            [*self._rank.values(), _NO_MERGE]
        )
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    def apply(self, ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Merge each fragment in place, storing a token's id at its first byte and -1 at its other bytes."""
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(ids))
        is_long = lengths > _LONG_FRAGMENT
        for start, length in zip(starts[is_long], lengths[is_long]):
            ids[start : start + length] = self._merge_long(
                ids[start : start + length].tolist()
            )

        positions = np.flatnonzero(np.repeat(~is_long, lengths))
        ranks = self._ranks_after(np.arange(len(positions)), positions, ids, is_start)
        while len(positions):
            active_starts = np.flatnonzero(is_start[positions])
            best_rank, merge_idx = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(positions)), active_starts
                ),
                1 << 32,
            )
            can_merge = best_rank != _NO_MERGE
            merge_idx = merge_idx[can_merge]
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                self._results[best_rank[can_merge]],
                -1,
            )
            # Only the pairs on either side of a merged token need their ranks recomputed.
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active = np.repeat(
                can_merge, np.diff(active_starts, append=len(positions))
            )
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_after(stale_idx, positions, ids, is_start)
        return ids

    def _ranks_after(
        self,
        indices: np.ndarray,
        positions: np.ndarray,
        ids: np.ndarray,
        is_start: np.ndarray,
    ) -> np.ndarray:
        """Look up the rank of merging each token at ``positions[indices]`` with the next token in its fragment."""
        next_positions = positions.take(indices + 1, mode="wrap")
        pair_idx = self._keys.get_indexer(
            ids[positions[indices]] << 32 | ids[next_positions]
        )
        return np.where(is_start[next_positions], _NO_MERGE, self._ranks[pair_idx])

    def _merge_long(self, ids: list[int]) -> list[int]:
        end = len(ids)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(left: int) -> int | None:
            return (
                self._rank.get(ids[left] << 32 | ids[next_pos[left]])
                if left >= 0 and next_pos[left] < end
                else None
            )

        heap = sorted(
            (rank, left) for left in range(end) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._results[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for neighbour in (prev_pos[left], left):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return ids


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_spec(json.loads(tokenizer_json))
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


def _validate_spec(spec: dict) -> dict:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_supported = not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    added_tokens_supported = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or (token["normalized"] and spec["normalizer"])
        for token in spec["added_tokens"]
    )
    is_byte_level = (
        last_step.get("type") == "ByteLevel"
        and (spec["decoder"] or last_step)["type"] == "ByteLevel"
    )
    if not (
        model["type"] == "BPE"
        and is_byte_level
        and model_supported
        and added_tokens_supported
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return spec


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if visible in Latin-1, else the next unused code point from U+0100."""
    unused_codes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(unused_codes))
        for byte in range(256)
    )


def _start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``offsets[-1]`` that is true at each start offset."""
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def _utf8_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of non-null strings."""
    joined = pc.binary_join(
        as_lists(words.cast(pa.binary()), np.array([0, len(words)])), b""
    )[0].as_py()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(words).to_numpy()
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of lists delimited by ``offsets``."""
    return as_lists(lists.flatten(), list_offsets(lists)[offsets])
