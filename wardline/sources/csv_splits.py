"""Parallel reader for large CSV files with multiline fields.

A newline ends a record only after an even number of quotes. An initial pass computes the quote parity
of each block of lines to determine which blocks start inside a quoted field. Single-line records are
then read directly from the source. The remaining lines are assembled into records and materialized,
and only the few fragments of records that span block boundaries are shuffled.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    from_csv,
    lit,
    octet_length,
    replace,
    rtrim,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wardline.functions.columns import to_struct_ddl
from wardline.functions.csv_text import CSV_OPTIONS
from wardline.sources.scratch import materialize

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_OPEN_FIELD_PATTERN = f'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
_CLOSE_FIELD_PATTERN = rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?'
MAX_LOOK_ALIKES = 1 << 16


class StrayQuoteError(ValueError):
    """Raised when a quote inside an unquoted field prevents finding record boundaries by quote parity."""


def read_in_blocks(
    spark: SparkSession, path: str, columns: Sequence[str], *, ordered: bool = False
) -> DataFrame:
    """Parse each CSV record into a ``fields`` struct of strings.

    Every file must have ``columns`` as its header and follow RFC 4180 quoting. With ``ordered``, a
    ``position`` column gives the source row order, which requires materializing all records.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    block_metadata = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        line, block_metadata.alias("place"), (quote_count % 2 == 1).alias("odd")
    )

    has_stray_quote = col("odd") & ~line.rlike(
        rf"\A(?:{_OPEN_FIELD_PATTERN}|{_CLOSE_FIELD_PATTERN})\z"
    )
    block_stats = (
        lines_df.groupBy("place", xxhash64("place"))
        .agg(count_if("odd"), bool_or(has_stray_quote))
        .collect()
    )
    block_states = spark.sparkContext.broadcast(
        _compute_block_states(sorted(block_stats))
    )
    lines_df = lines_df.select(line, xxhash64("place").alias("block"), "odd")
    is_passthrough = (
        lit(False)
        if ordered
        else _is_complete_record(lines_df, block_states, len(columns))
    )
    unassembled_df = lines_df.filter(~is_passthrough).withColumn(
        "value", line.cast("binary")
    )
    fragments_df = unassembled_df.mapInArrow(
        partial(_process_by_block, _assemble_block_records, block_states),
        "record binary, position long, border long, heads boolean",
    )
    fragments_df = materialize(fragments_df)

    sorted_fragments = sort_array(collect_list(struct("position", "record")))[
        "record"
    ].cast("array<string>")
    cross_block_df = (
        fragments_df.filter("border IS NOT NULL")
        .groupBy("border")
        .agg(
            array_join(sorted_fragments, "\n").alias("record"),
            F.min("position").alias("position"),
            F.max("heads").alias("heads"),
        )
    )
    single_block_df = fragments_df.filter("border IS NULL").withColumn(
        "record", col("record").cast("string")
    )
    passthrough_df = lines_df.filter(is_passthrough).select(
        line.alias("record"), lit(False).alias("heads")
    )
    records_df = single_block_df.unionByName(cross_block_df).unionByName(
        passthrough_df, allowMissingColumns=True
    )
    records_df = records_df.withColumn("record", rtrim("record", lit("\r"))).filter(
        "record != ''"
    )

    fields = from_csv(
        "record", to_struct_ddl(dict.fromkeys(columns, "string")), CSV_OPTIONS
    ).alias("fields")
    if records_df.filter("heads").select(fields).distinct().count() > 1:
        raise ValueError(f"The files in {path} don't all have the same header")
    return records_df.filter("NOT heads").select(
        fields, *(["position"] if ordered else [])
    )


def _is_complete_record(
    lines_df: DataFrame, blocks: Broadcast, num_columns: int
) -> Column:
    """Build a predicate that matches only complete data records, based on line content rather than input splits.

    A header or a line inside a quoted field can look like a record, so any line that shares a hash with
    such an ambiguous line is rejected. If there are too many ambiguous hashes to collect, no line matches.
    """
    line = col("value")
    is_candidate = ~col("odd") & (substring_index(line, ",", num_columns - 1) != line)
    line_hash = F.hash(line)
    hashed_df = lines_df.select(
        "block", "odd", when(is_candidate, line_hash).alias("group")
    )
    ambiguous_df = hashed_df.mapInArrow(
        partial(_process_by_block, _find_ambiguous_lines, blocks), "group int"
    ).distinct()
    ambiguous_hashes = [row.group for row in ambiguous_df.take(MAX_LOOK_ALIKES + 1)]
    return (
        lit(False)
        if len(ambiguous_hashes) > MAX_LOOK_ALIKES
        else is_candidate & ~line_hash.isin(ambiguous_hashes)
    )


def _compute_block_states(
    block_stats: Sequence[tuple],
) -> dict[int, tuple[int, int | None, bool]]:
    """Map each block ID to (block index, start block of any record it continues, whether it starts a file)."""
    states, record_start_block = {}, None
    for file_path, file_blocks in groupby(block_stats, lambda row: row[0].file_path):
        for block_metadata, block_id, odd_line_count, has_stray_quote in file_blocks:
            if has_stray_quote:
                raise StrayQuoteError(file_path)
            block_index = len(states)
            states[block_id] = (
                block_index,
                record_start_block,
                block_metadata.file_block_start == 0,
            )
            if odd_line_count:
                record_start_block = (
                    block_index
                    if (odd_line_count + (record_start_block is not None)) % 2
                    else None
                )
        if record_start_block is not None:
            raise StrayQuoteError(file_path)
    return states


def _process_by_block(
    handle: Callable, blocks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batches_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["block"]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in zip([0, *run_ends], run_ends)
            )

    states: Mapping[int, tuple] = blocks.value
    for block_id, block_runs in groupby(
        split_batches_by_block(), lambda run: run["block"][0].as_py()
    ):
        if block_id not in states:
            raise RuntimeError(
                "The files, or the way in which they are split, changed between two passes"
            )
        yield from handle(block_runs, *states[block_id])


def _find_ambiguous_lines(
    runs: Iterator[pa.RecordBatch], _: int, border: int | None, heads: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes of a block's candidate lines that are headers or end inside a quoted field."""
    in_quotes = border is not None
    for run in runs:
        is_ambiguous = (
            np.logical_xor.accumulate(run["odd"].to_numpy(zero_copy_only=False))
            ^ in_quotes
        )
        in_quotes = bool(is_ambiguous[-1])
        is_ambiguous[0] |= heads
        heads = False
        yield pa.record_batch(
            {"group": run["group"].filter(is_ambiguous).drop_null().unique()}
        )


def _assemble_block_records(
    runs: Iterator[pa.RecordBatch], number: int, border: int | None, heads: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a block's complete records, plus fragments tagged with the block in which their record starts."""
    record_count, in_quotes, buffered_lines = 0, border is not None, []

    def build_batch(records: pa.Array, border: int | None) -> pa.RecordBatch:
        nonlocal record_count
        indices, record_count = np.arange(
            record_count, record_count + len(records)
        ), record_count + len(records)
        start_blocks = pa.repeat(pa.scalar(border, pa.int64()), len(records))
        return pa.record_batch(
            {
                "record": records,
                "position": (number << 32) + indices,
                "border": start_blocks,
                "heads": (indices == 0) & heads,
            }
        )

    for run in runs:
        lines, has_odd_quotes = run["value"].cast(pa.binary()), run["odd"].to_numpy(
            zero_copy_only=False
        )
        ends_in_quotes = np.logical_xor.accumulate(has_odd_quotes) ^ in_quotes
        if not all(
            map(
                re.compile(_OPEN_FIELD_PATTERN.encode()).fullmatch,
                lines.filter(has_odd_quotes & ends_in_quotes).to_pylist(),
            )
        ):
            raise StrayQuoteError(
                "An unquoted field ends in a quote; read the file with line_breaks=False"
            )
        offsets = np.r_[0, len(buffered_lines) + 1 + np.flatnonzero(~ends_in_quotes)]
        lines = pa.concat_arrays([pa.array(buffered_lines, pa.binary()), lines])
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines), b"\n"
        )
        in_quotes, buffered_lines = (
            bool(ends_in_quotes[-1]),
            lines[offsets[-1] :].to_pylist(),
        )
        if border is not None and len(records):
            yield build_batch(records[:1], border)
            records, border = records[1:], None
        yield build_batch(records, None)
    if buffered_lines:
        yield build_batch(
            pa.array([b"\n".join(buffered_lines)]), number if border is None else border
        )
