"""A content-addressed archive of WARC records.

An archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads keyed by SHA-256.
``headers`` stores the raw bytes before and after each record's payload, along with its content address.
Joining the tables reconstructs the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    endswith,
    first,
    format_string,
    greatest,
    instr,
    isnull,
    left,
    length,
    lit,
    lpad,
    nullif,
    position,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
)

from wardline.functions.columns import as_column
from wardline.session import default_settings
from wardline.sources.files import Location
from wardline.sources.scratch import SHUFFLE_CLEANUP_CONFIG

PAGE_URN = "urn:wardline:page:"
BLANK_LINE = "\r\n\r\n"
# ISO 28500 profile for a revisit record whose payload is stored in an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_SCHEMA = "head binary, tail binary, address binary, embedded boolean"
_PAYLOAD_SCHEMA = "address binary, payload binary"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Append a WARC record for each row of ``page_id``, ``url`` and ``html`` to the archive in ``archive_dir``.

    When pages in this batch share a payload of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a ``response`` record and the rest become ``revisit`` records. Null HTML becomes an empty
    payload and a null URL becomes ``about:blank``. Pages with a null id sort last and get a hash-based
    record id. Duplicate rows produce duplicate records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit("about:blank"))
    for unsafe_char in "\r\n ":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    id_suffix = coalesce(
        col("page_id").cast("string"),
        concat(lit("sha1-"), F.sha1(concat_ws(" ", "url", "html"))),
    )
    page_metadata = pages.select(
        "page_id",
        format_string(f"<{PAGE_URN}%s>", id_suffix).alias("record_id"),
        url.alias("url"),
        _content_address(payload).alias("address"),
        F.sha1(payload).alias("sha1"),
        length(payload).alias("bytes"),
    )
    # Group by the hex-encoded address so that Spark can split skewed keys in the join back on the raw address.
    first_page = F.min(struct(isnull("page_id"), "page_id", "record_id", "url")).alias(
        "first"
    )
    payload_groups = page_metadata.filter(col("bytes") >= min_revisit_bytes).groupBy(
        F.hex("address").alias("hex")
    )
    originals = (
        payload_groups.agg(first_page, count("*").alias("n"))
        .filter("n > 1")
        .select(unhex("hex").alias("address"), "first")
    )

    is_revisit = col("first.record_id").isNotNull() & (
        col("first.record_id") != col("record_id")
    )
    http_header = format_string(
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d{BLANK_LINE}",
        "bytes",
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "WARC-Refers-To-Date": when(is_revisit, fetched_at),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            length(http_header) + when(is_revisit, 0).otherwise(col("bytes"))
        ).cast("string"),
    }
    header_lines = (
        concat(lit(f"{field}: "), value) for field, value in warc_fields.items()
    )
    headers = page_metadata.join(originals, "address", "left").select(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_header)
        .cast("binary")
        .alias("head"),
        lit(BLANK_LINE.encode()).alias("tail"),
        "address",
        (~is_revisit).alias("embedded"),
    )
    _write_archive(headers, pages.select(payload.alias("payload")), archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Append complete WARC records from the binary ``record`` column to the archive in ``archive_dir``.

    The payload starts after the WARC header and, for HTTP records, the HTTP header. Malformed records
    are also preserved byte for byte, and null records are stored as empty records.
    """
    record = coalesce("record", lit(b""))
    decoded_df = records.select(
        record.alias("record"), decode(record, "ISO-8859-1").alias("text")
    )
    warc_sep_pos = instr("text", BLANK_LINE)
    warc_end = when(warc_sep_pos > 0, warc_sep_pos + len(BLANK_LINE) - 1).otherwise(0)
    is_http = left("text", warc_end).rlike(r"(?im)^Content-Type:[ \t]*application/http")
    http_sep_pos = position(lit(BLANK_LINE), "text", warc_end + 1)
    decoded_df = decoded_df.withColumn(
        "start",
        when(
            is_http & (http_sep_pos > 0), http_sep_pos + len(BLANK_LINE) - 1
        ).otherwise(warc_end),
    )
    trailer_length = when(endswith("text", lit(BLANK_LINE)), len(BLANK_LINE)).otherwise(
        0
    )
    start = col("start")
    stop = greatest(length("record") - trailer_length, "start")
    parts = decoded_df.select(
        substr("record", lit(1), start).alias("head"),
        substr("record", start + 1, stop - start).alias("payload"),
        substr("record", stop + 1).alias("tail"),
    )
    headers = parts.select(
        "head",
        "tail",
        _content_address(col("payload")).alias("address"),
        lit(True).alias("embedded"),
    )
    _write_archive(headers, parts.select("payload"), archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconstruct each archived ``record`` and return it with its ``head`` and ``payload``.

    For a page archived as a revisit, ``payload`` holds the full content even though the record omits it.
    Every payload's checksum is verified, and a missing or corrupt payload fails the job.
    """
    checksum_matches = _content_address(col("payload")) == col("address")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{archive_dir}/payloads")
    payloads = payloads.withColumn("payload", when(checksum_matches, col("payload")))
    joined_df = (
        spark.read.schema(_HEADER_SCHEMA)
        .parquet(f"{archive_dir}/headers")
        .join(payloads, "address", "left")
    )
    payload_error = raise_error(
        concat(lit("Missing or damaged payload "), F.hex("address"))
    )
    payload = coalesce("payload", payload_error)
    record = concat("head", when(col("embedded"), payload).otherwise(lit(b"")), "tail")
    return joined_df.select(record.alias("record"), "head", payload.alias("payload"))


def warc_field(head: Column | str, name: str) -> Column:
    """Extract a field from a record's WARC header, returning null if it is missing."""
    header = substring_index(as_column(head).cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id generated by ``archive_pages``, returning null if it has none."""
    return regexp_extract(record_id, rf"^<{PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")


def base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32, in 40-bit chunks."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _write_archive(headers: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    """Write payloads first so a failed run leaves no orphaned headers. Concurrent writers are not supported."""
    spark = headers.sparkSession
    payloads_path = f"{archive_dir}/payloads"
    hashed_payloads = payloads.select(
        "payload",
        _content_address(col("payload")).alias("address"),
        xxhash64("payload").alias("witness"),
    )
    collision_error = raise_error(
        concat(lit("Different payloads share the address "), F.hex("address"))
    )
    verified_payload = when(
        F.min("witness") == F.max("witness"), first("payload")
    ).otherwise(collision_error)
    new_payloads = hashed_payloads.groupBy("address").agg(
        verified_payload.alias("payload")
    )
    if Location(spark, payloads_path).exists():
        new_payloads = new_payloads.join(
            spark.read.schema(_PAYLOAD_SCHEMA).parquet(payloads_path),
            "address",
            "left_anti",
        )
    with default_settings(spark, SHUFFLE_CLEANUP_CONFIG):
        new_payloads.write.parquet(payloads_path, mode="append", compression="zstd")
        headers.write.parquet(
            f"{archive_dir}/headers", mode="append", compression="zstd"
        )
