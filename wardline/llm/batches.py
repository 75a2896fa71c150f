"""Helpers for running NumPy kernels over text in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardline.functions.columns import to_struct_ddl, named
from wardline.schema import Schema

Kernel = Callable[[pa.Array], Sequence[pa.Array]]

SLICE_BYTES = 1 << 19


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield ``(rows, texts)`` slices with about ``slice_bytes`` of text. Nulls in ``texts`` become empty."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        for start, stop in chunk_by_weight(
            pc.binary_length(texts).to_numpy(), slice_bytes
        ):
            yield batch[start:stop], texts[start:stop]


def map_texts(
    docs: DataFrame,
    kernel_factory: Callable[[], Kernel],
    added_schema: Schema,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a kernel to ``text`` and append its output to the ``keep`` columns (all columns by default).

    ``kernel_factory`` is called once per task. Columns in ``added_schema`` replace those with the same name.
    """
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in added_schema
    ]
    schema = StructType(
        [
            *(docs.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(to_struct_ddl(added_schema)),
        ]
    )
    output_cols = schema.names
    # Alias the columns because mapInArrow would parse a dot in a name as struct field access.
    aliases = {name: f"kept{index}" for index, name in enumerate(passthrough_cols)} | {
        "text": "text"
    }

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for rows, texts in iter_text_slices(batches, slice_bytes):
            kernel = kernel or kernel_factory()
            yield pa.record_batch(
                [*(rows[aliases[name]] for name in passthrough_cols), *kernel(texts)],
                names=output_cols,
            )

    return docs.select(
        *(named(name).alias(alias) for name, alias in aliases.items())
    ).mapInArrow(apply_kernel, schema)


def chunk_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` chunks that weigh less than ``target_weight``, excluding their last element."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // target_weight
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, replacing invalid UTF-8 bytes with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class CharacterMap:
    """Translates code points with a mapping function, caching the result for each distinct character."""

    _UNKNOWN = 0xFFFFFFFF

    def __init__(self, map_char: Callable[[str], str]):
        self._rule = map_char
        self._table = np.full(0x110000, self._UNKNOWN, np.uint32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        mapped = self._table.take(codes)
        if mapped.max(initial=0) < self._UNKNOWN:
            return mapped
        for code in np.flatnonzero(np.bincount(codes[mapped == self._UNKNOWN])):
            self._table[code] = ord(self._rule(chr(code)))
        return self._table.take(codes)


def collapse_spaces(codes: np.ndarray) -> np.ndarray:
    """Collapse consecutive spaces in a code point array into a single space."""
    space_mask = codes == ord(" ")
    space_mask[1:] &= space_mask[:-1].copy()
    space_mask[:1] = False
    return codes.compress(~space_mask)
