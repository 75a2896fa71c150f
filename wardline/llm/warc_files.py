"""Read and write standard WARC files for interoperability with crawlers and other tools."""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, endswith, length, lit, substr, when

from wardline.llm.web_archive import BLANK_LINE

_BATCH_BYTES = 8 << 20


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write the ``record`` column to a new directory of gzipped WARC files, skipping null records."""
    record = col("record")
    trailer = lit(BLANK_LINE.encode())
    without_trailer = when(
        endswith(record, trailer),
        substr(record, lit(1), length(record) - len(BLANK_LINE)),
    )
    lines = records.filter(record.isNotNull()).select(
        without_trailer.otherwise(record).cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="gzip", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``record`` from uncompressed or gzipped WARC files. A corrupt file fails the job.

    A task loads each file into memory in its stored form and decompresses it one record at a time.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(_split_files, "record binary")
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in (
        record
        for batch in batches
        for file in batch["content"]
        for record in _iter_records(file.as_py())
    ):
        buffer.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch({"record": buffer})
            buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(BLANK_LINE.encode())
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or (trailer := stream.read(len(BLANK_LINE))) != BLANK_LINE.encode()
        ):
            raise ValueError(f"Not a whole WARC record: {header[:200]!r}")
        yield header + block + trailer
