"""Tests for CSV I/O, versioned outputs, stored tables and scratch storage."""

import csv
import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import (
    assert_rows,
    parse_timestamp,
    few_scratch_rows,
    create_df,
    read_records,
    collect_sorted_rows,
)
from wardline.operators.projection import missing_to_null
from wardline.plans.audits import check_export, infer_export_schemas
from wardline.plans.measurements import ingest_vitals
from wardline.schema import CLINICAL_TABLES, SCHEMAS
from wardline.session import default_settings
from wardline.sources import csv_inference, stored
from wardline.sources.csv_files import read_csv, save_csv, save_export, write_csv
from wardline.sources.csv_inference import (
    ColumnProfile,
    profile_columns,
    read_csv_inferred,
)
from wardline.sources.json_files import write_json
from wardline.sources.publish import publish_table
from wardline.sources.scratch import materialize, get_shared_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import load_tables
from wardline.sources.versions import VersionLog, replacing


@pytest.fixture(scope="module")
def export(spark, data_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("export"))
    save_export(
        spark,
        {
            name: missing_to_null(df)
            for name, df in load_tables(spark, data_dir).items()
        },
        export_dir,
    )
    return export_dir


def create_key_value_df(spark, *rows):
    return create_df(spark, "key bigint, value string", rows)


def test_csv_round_trip(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        'a\\"b',
        "\\",
        " x ",
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
        "NULL",
        "\ufeff\U0001f642",
        None,
    ]
    df = create_df(
        spark,
        "text string, id bigint, number double, flag boolean, time timestamp_ntz",
        [
            (
                text,
                2**62 + n,
                0.1**n,
                n % 2 == 0,
                parse_timestamp("03-10 02:30:00.000001"),
            )
            for n, text in enumerate(texts)
        ],
    )
    write_csv(df.repartition(3), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), dict(df.dtypes)),
        collect_sorted_rows(df),
        tolerance=0,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\\", "é", " x"], k=rng.randrange(8))
        )
        for _ in range(3_000)
    ]
    texts[1_000] = "a field that runs through several blocks\n" * 400
    rows = [(text, number, texts[-number]) for number, text in enumerate(texts)]
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("first", "row.number", "last"), *rows[:9], (), *rows[9:]]
        )
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    ):
        df = read_csv(
            spark,
            str(tmp_path / "big.csv"),
            {"row.number": "bigint"},
            split_bytes=4_000,
            order_as="order",
        )
    assert len(df.inputFiles()) > 20
    assert df.orderBy("order").drop("order").collect() == [
        (number, first or None, last or None) for first, number, last in rows
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_is_not_copied_and_tolerates_split_size_change(
    spark, tmp_path, line_end
):
    # Synthetic multiline fields whose embedded lines match the header and other records; one spans several blocks.
    rows = [
        (str(number), 'a, "b"' if number % 7 == 0 else "x") for number in range(5_000)
    ]
    rows += [
        ("a", "\n1,x\nid,text\n\n2,x\r\n"),
        ("b", "3,x\n" * 3_000),
        ("id", "text"),
        ("1", "x"),
        ("c", "\r\n"),
    ]
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "text"), *rows, (), ("short",)]
        )
    with few_scratch_rows(spark, 30), default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        df = read_csv(spark, str(tmp_path / "big.csv"), split_bytes=4_000)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "7k"}):
        assert_rows(df, [*rows, ("short", None)])


def write_multiline_records(path, notes):
    """Write 50,000 synthetic records; the first ``notes`` have a field whose middle line looks like a record."""
    rows = [
        (str(number), f"a\nb,{number}\nc" if number < notes else "x")
        for number in range(50_000)
    ]
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "text"), *rows])
    return rows


def test_multiline_fields_do_not_cause_other_records_to_be_copied(spark, tmp_path):
    rows = write_multiline_records(tmp_path / "in.csv", notes=2_000)
    with few_scratch_rows(spark, 2_010):
        assert_rows(read_csv(spark, str(tmp_path), split_bytes=0), rows)


def test_no_records_are_lost_when_ambiguous_lines_exceed_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardline.sources.csv_splits.MAX_LOOK_ALIKES", 10)
    rows = write_multiline_records(tmp_path / "in.csv", notes=20)
    assert_rows(read_csv(spark, str(tmp_path), split_bytes=0), rows)


def test_gzip_output_limits_records_per_file_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardline.sources.csv_files.GZIP_RECORDS", 100)
    rows = list(enumerate(["a,b", '"', "\\", " x ", "a\r\nb", "\n", "é", None] * 50))
    save_csv(
        create_key_value_df(spark, *rows).coalesce(1),
        str(tmp_path / "out"),
        compress=True,
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.csv.gz")
    ]
    assert len(contents) == 4 and all(
        content.startswith(b"key,value\n") for content in contents
    )
    assert_rows(read_csv(spark, str(tmp_path / "out"), {"key": "bigint"}), rows)


def test_large_gzip_file_is_read_without_copying(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b"a,b\n" + b'1,"x\ny"\n' * 100))
    with few_scratch_rows(spark, 0):
        assert_rows(
            read_csv(spark, str(tmp_path), split_bytes=0), [("1", "x\ny")] * 100
        )


def test_gzip_crlf_file_preserves_embedded_newlines(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b'a,b\r\n1,"x\r\ny"\r\n'))
    assert_rows(read_csv(spark, str(tmp_path)), [("1", "x\r\ny")])


def test_single_column_csv_preserves_embedded_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a\nx\n"1\nx\na\n2"\ny\na\n')
    assert_rows(
        read_csv(spark, str(tmp_path), split_bytes=0),
        [("x",), ("1\nx\na\n2",), ("y",), ("a",)],
    )


@pytest.mark.parametrize("lines", ['1,5" disk\n', '1,5" disk\n2,3" disk\n'])
def test_quotes_in_unquoted_fields_are_read_literally(spark, tmp_path, lines):
    (tmp_path / "in.csv").write_text("a,b\n" + lines)
    assert_rows(
        read_csv(spark, f"{tmp_path}/*.csv", split_bytes=0),
        [line.split(",") for line in lines.splitlines()],
    )


def test_small_crlf_file_preserves_embedded_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'a,b\r\n1,"x\r\ny"\r\n')
    assert_rows(read_csv(spark, str(tmp_path)), [("1", "x\r\ny")])


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_native_reader_sees_only_latest_committed_export(spark, tmp_path, write):
    (tmp_path / "_notes.txt").write_text("someone else's file")
    for value in ("old", "new"):
        write(create_key_value_df(spark, (1, value), (2, value)), str(tmp_path))
    with pytest.raises(Exception, match="the disk is full"):
        write(
            spark.range(1).select(
                raise_error("the disk is full").cast("string").alias("value")
            ),
            str(tmp_path),
        )
    for recursive in (False, True):
        loaded_df = spark.read.load(
            str(tmp_path),
            write.__name__.removeprefix("write_"),
            header=True,
            recursiveFileLookup=recursive,
        )
        assert_rows(loaded_df.select("value"), [("new",), ("new",)])
    assert (tmp_path / "_notes.txt").exists() and len(
        VersionLog(spark, str(tmp_path)).superseded()
    ) == 1


@pytest.mark.parametrize("split_bytes", [0, 1_000])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, split_bytes):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), split_bytes=split_bytes).collect()


def test_schema_inference_uses_all_values(spark, tmp_path):
    columns = {
        "whole": (["+1", "", "007"], "bigint"),
        "wide": (["1", "9223372036854775808", "2"], "double"),
        "mixed": (["1", "2.", ".5e1"], "double"),
        "flag": (["TRUE", "false", ""], "boolean"),
        "flag.or.number": (["true", "1", "0"], "string"),
        "padded": (["1", " 2", "3"], "string"),
        "endless": (["1", "1e999", "3"], "string"),
        "day": (["2024-01-01"] * 3, "string"),
        "blank": (["", '""', ""], "string"),
    }
    lines = [columns, *zip(*(fields for fields, _ in columns.values()))]
    (tmp_path / "in.csv").write_text("".join(",".join(line) + "\n" for line in lines))
    df, profile = read_csv_inferred(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert [column.missing_count for column in profile] == [1, 0, 0, 1, 0, 0, 0, 0, 3]
    assert_rows(
        df.select("whole", "mixed", "flag"),
        [(1, 1.0, True), (None, 2.0, False), (7, 5.0, None)],
    )


def test_last_row_can_change_inferred_type(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c\n" + "1,1,\n" * 5_000 + "x,1.5,true\n")
    df, _ = read_csv_inferred(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("a", "string"), ("b", "double"), ("c", "boolean")]


def test_type_inference_edge_cases(spark):
    # Synthetic literals, some deliberately malformed.
    literals_by_type = {
        "bigint": [
            "-0",
            "9" * 18,
            str(2**63 - 1),
            str(-(2**63)),
            "+" + "0" * 5_000 + "1",
        ],
        "double": [
            str(2**63),
            str(-(2**63) - 1),
            "1.0",
            "1e2",
            "-.5",
            "1.7e308",
            "1e-999",
            "9" * 308,
        ],
        "boolean": ["tRuE", "FALSE"],
        "string": [
            "1.8e308",
            "9" * 309,
            "9" * 309 + ".0",
            "1\n",
            "true\n",
            "fal\u017fe",
            "\u0661",
            "1_0",
            "NaN",
            ".",
        ],
    }
    fields, expected_types = zip(
        *(
            (field, dtype)
            for dtype, group in literals_by_type.items()
            for field in group
        )
    )
    raw_df = create_df(
        spark, ", ".join(f"c{index} string" for index in range(len(fields))), [fields]
    )
    assert (
        tuple(column.data_type for column in profile_columns(raw_df)) == expected_types
    )


def test_profile_covers_all_batches_and_partitions(spark):
    raw_df = spark.range(1_000, numPartitions=3).selectExpr(
        "if(id % 10 = 9, NULL, 'x') AS word",
        "if(id = 499, '0.5', string(id)) AS number",
        "CASE id WHEN 0 THEN 'true' WHEN 999 THEN '1' END AS mixed",
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert profile_columns(raw_df) == [
            ColumnProfile("word", 1, "string", 1_000, 100),
            ColumnProfile("number", 2, "double", 1_000, 0),
            ColumnProfile("mixed", 3, "string", 1_000, 998),
        ]


def test_simple_numbers_and_known_string_columns_skip_per_field_parsing(monkeypatch):
    parsed_fields = []
    infer_type = csv_inference._kind
    monkeypatch.setattr(
        csv_inference,
        "_kind",
        lambda field: parsed_fields.append(field) or infer_type(field),
    )
    batches = [
        pa.record_batch({"number": ["1", "-2.5", "3.0E-4"], "word": ["a", "a", None]}),
        pa.record_batch({"number": ["4", ".5", None], "word": ["b", "c", None]}),
    ]
    (stats,) = csv_inference._tally(iter(batches))
    assert parsed_fields == ["a", ".5"]
    assert stats.select(["rows", "missing"]).to_pydict() == {
        "rows": [6, 6],
        "missing": [1, 2],
    }


@pytest.mark.parametrize(
    "content, expected", [("", []), ("a\n", [ColumnProfile("a", 1, "string", 0, 0)])]
)
def test_profiles_empty_and_header_only_files(spark, tmp_path, content, expected):
    (tmp_path / "in.csv").write_text(content)
    assert read_csv_inferred(spark, str(tmp_path))[1] == expected


def test_export_is_loaded_with_inferred_schemas(spark, data_dir, export):
    report_df = (
        infer_export_schemas(spark, export)
        .filter("table_name = 'patient'")
        .orderBy("position")
    )
    assert [(row.column_name, row.data_type) for row in report_df.collect()] == list(
        SCHEMAS["patient"].items()
    )
    assert spark.table("export_labs").count() == len(read_records(data_dir, "labs"))


def test_complete_export_reports_row_and_column_counts(spark, data_dir, export):
    expected = [
        (name, False, len(read_records(data_dir, name)), len(SCHEMAS[name]))
        for name in CLINICAL_TABLES
    ]
    assert_rows(check_export(spark, export), expected)


def test_incomplete_export_loads_no_tables(spark, tmp_path):
    (tmp_path / "lab.csv").write_text("labid\n1\n")
    assert_rows(
        check_export(spark, str(tmp_path)),
        [(name, name != "labs", None, None) for name in CLINICAL_TABLES],
    )


def test_ingest_vitals_preserves_all_rows(spark, data_dir, export, tmp_path):
    vitals_df = ingest_vitals(spark, f"{export}/vitalPeriodic.csv", str(tmp_path))
    assert vitals_df.count() == len(read_records(data_dir, "vitals"))
    assert_rows(
        vitals_df.filter(col("vitalid").isin(2, 3, 5)),
        [
            (2, 1, parse_timestamp("03-10 05:59:59.999999"), None, None, 36.835, 2),
            (3, 1, parse_timestamp("03-10 06:00"), None, None, None, 3),
            (5, 2, parse_timestamp("04-20 13:00"), 61.0, None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_ingest_vitals_uses_zstd_unless_codec_is_configured(
    spark, export, tmp_path, settings, codec
):
    with default_settings(spark, settings):
        ingest_vitals(spark, f"{export}/vitalPeriodic.csv", str(tmp_path))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.glob("v*/part-*")
    } == {codec}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.write(create_key_value_df(spark, (1, "old")), "first")
    failing_df = table.read().withColumn(
        "value", raise_error("the disk is full").cast("string")
    )
    for attempt in (
        lambda: table.write(failing_df, "second"),
        lambda: table.replace(failing_df),
    ):
        with pytest.raises(Exception, match="the disk is full"):
            attempt()
    assert_rows(table.read(), [(1, "old")])
    assert table.write(create_key_value_df(spark, (1, "new")), "second")
    assert not table.write(create_key_value_df(spark, (1, "again")), "first")
    assert_rows(table.read(), [(1, "new")])


@pytest.mark.parametrize("key", [["key"], []])
def test_compaction_preserves_rows_and_reduces_part_count(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    table = StoredTable(spark, str(tmp_path), key)
    rows = [(number % 3, str(number)) for number in range(5)]
    for row in rows:
        table.write(create_key_value_df(spark, row))
    assert list(VersionLog(spark, str(tmp_path)).latest().parts.values()) == [4, 1]
    assert_rows(
        StoredTable(spark, str(tmp_path)).read(), dict(rows).items() if key else rows
    )


def test_repeated_merges_leave_no_scratch_tables_and_bound_part_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER", 2)
    StoredTable(spark, str(tmp_path), ["key"]).write(
        create_key_value_df(spark, (0, "of an earlier run"))
    )
    (initial_part,), scratch_dir = tmp_path.glob("v*"), Path(get_shared_folder(spark))
    scratch_before = set(scratch_dir.glob("*/*"))
    table = StoredTable(spark, str(tmp_path), ["key"], prune=True)
    for number in range(1, 31):
        table.merge(
            create_key_value_df(spark, (number, "new")),
            lambda df: df,
            f"batch-{number}",
        )
        assert len(list(tmp_path.glob("v*"))) <= 8
    assert (
        table.read().count() == 31
        and initial_part.exists()
        and set(scratch_dir.glob("*/*")) == scratch_before
    )
    assert all(
        StoredTable(spark, str(tmp_path)).has_applied(f"batch-{number}")
        for number in range(1, 31)
    )


def test_replace_keeps_existing_files_and_does_not_break_open_readers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = StoredTable(spark, str(tmp_path))
    previous_df = table.replace(create_key_value_df(spark, (1, "old")))
    table.replace(create_key_value_df(spark, (2, "new")))
    assert_rows(table.read(), [(2, "new")])
    assert_rows(previous_df, [(1, "old")])
    assert (tmp_path / "notes.txt").exists()
    (tmp_path / "v00000003-underway").mkdir()
    (superseded,) = VersionLog(spark, str(tmp_path)).superseded()
    assert all(superseded in file for file in previous_df.inputFiles())


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), replacing(spark, str(tmp_path)):
        StoredTable(spark, str(tmp_path)).write(
            create_key_value_df(spark, (1, "faster")), "delivery"
        )
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(1, "faster")])


def test_table_rejects_schema_mismatch_and_unsafe_labels(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(create_key_value_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="layout"):
        table.write(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        table.write(create_key_value_df(spark, (1, "a")), "../*")


def test_publish_rejects_missing_required_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="Missing columns: stay"):
        publish_table(spark.range(1), "nameless", str(tmp_path), required=["stay"])
    assert not any(tmp_path.iterdir())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "99", "spark.sql.files.minPartitionNum": "7"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "7"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
