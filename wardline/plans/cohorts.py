"""Look up, sample and export cohorts of stays."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from wardline.functions.json_text import json_record
from wardline.operators.features import build_stay_records
from wardline.operators.id_sets import filter_tables_by_ids
from wardline.operators.joins import filter_by_ids, lookup_join
from wardline.operators.outcomes import outcome_label
from wardline.operators.projection import union_by_name
from wardline.operators.ranking import balanced_sample
from wardline.plans.features import HEAD_ROWS, load_or_build_features
from wardline.schema import (
    CLINICAL_TABLES,
    EXPIRED,
    EXPORT_FILES,
    MORTALITY,
    STAY_ID,
    SURVIVED,
)
from wardline.session import default_settings
from wardline.sources.csv_files import load_export, save_export
from wardline.sources.files import Location
from wardline.sources.json_files import read_json, write_json
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.tables import Tables, load_tables, read_table
from wardline.sources.versions import replacing

MANIFEST_FILE = "manifest.json"
MANIFEST_IDS = "manifest_ids.json"
EXTRACT_FILE_ROWS = 1_000_000


def cohort_lookup(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Return one feature record per requested stay. ``features`` is an optional path to a stored table."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return filter_by_ids(
        load_or_build_features(spark, data_dir, features), requests, STAY_ID
    )


def stay_lookup_json(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Return a JSON array per request with the stay's full record, or an empty array if the stay is unknown."""
    requests = read_table(spark, data_dir, "prediction_requests").select(
        "request_id", STAY_ID
    )
    records = load_or_build_features(spark, data_dir, features)
    joined = lookup_join(
        requests.distinct(), records.withColumn("found", lit(1)), [STAY_ID]
    )
    payload = concat(lit("["), json_record(records.columns), lit("]"))
    return joined.select(
        "request_id",
        STAY_ID,
        coalesce("found", lit(0)).cast("bigint").alias("record_count"),
        when(isnull("found"), "[]").otherwise(payload).alias("payload"),
    )


def first_stay_ids(spark: SparkSession, data_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """Return the distinct stays in the first ``n`` rows of the outcome export."""
    first_rows = (
        read_table(spark, data_dir, "apache_result").orderBy("resultid").limit(n)
    )
    return (
        first_rows.filter(isnotnull(STAY_ID))
        .groupBy(STAY_ID)
        .agg(F.min("resultid").alias("first_resultid"))
    )


def cohort_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON manifest for each requested cohort with its known stay ids, their count and the file names.

    Each manifest is a single row, so its ids must fit in one row. ``extract_cohort`` has no such limit.
    """
    tables = load_tables(spark, data_dir, ["prediction_requests", "patient"])
    requests = tables["prediction_requests"].select("cohort_id", STAY_ID)
    known_stays = tables["patient"].select(STAY_ID, col(STAY_ID).alias("known_id"))
    members = lookup_join(requests.distinct(), known_stays, [STAY_ID])
    manifests = members.groupBy("cohort_id").agg(
        sort_array(collect_list("known_id")).alias("patient_ids"),
        count("known_id").alias("patient_count"),
        lit(list(EXPORT_FILES.values())).alias("files_extracted"),
    )
    return read_json(
        spark,
        write_json(manifests, output or new_scratch_folder(spark, "manifests")),
        manifests.schema,
    )


def extract_cohort(tables: Tables, requested_stays: DataFrame, output: str) -> str:
    """Export the requested stays' rows from the five clinical tables as CSV and return the output path.

    Any previous export is fully overwritten. The manifest records the stay count and file names.
    The list of ids can be very large, so it is written to a JSON folder that the manifest references.
    Part files are capped at ``EXTRACT_FILE_ROWS`` rows so that one task can read each file without splitting it.
    """
    spark = requested_stays.sparkSession
    cohort = materialize(
        filter_by_ids(tables["patient"].select(STAY_ID), requested_stays, STAY_ID)
    )
    cohort_tables = filter_tables_by_ids(
        {name: tables[name] for name in CLINICAL_TABLES}, cohort, STAY_ID
    )
    with replacing(spark, output) as path:
        with default_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": str(EXTRACT_FILE_ROWS)}
        ):
            save_export(spark, cohort_tables, path)
        cohort.write.json(f"{path}/{MANIFEST_IDS}")
        manifest = {
            "patient_ids_file": MANIFEST_IDS,
            "patient_count": cohort.count(),
            "files_extracted": list(EXPORT_FILES.values()),
        }
        (Location(spark, path) / MANIFEST_FILE).write_text(
            json.dumps(manifest, indent=2)
        )
    return output


def cohort_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all requested stays as CSV and return the row, column and stay counts of each exported table."""
    tables = load_tables(spark, data_dir, [*CLINICAL_TABLES, "prediction_requests"])
    path = extract_cohort(
        tables,
        tables["prediction_requests"],
        output or new_scratch_folder(spark, "extract"),
    )
    return union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).cast("bigint").alias("column_count"),
            count_distinct(STAY_ID).alias("stay_count"),
        )
        for name, table in load_export(spark, path, whole_files=True).items()
    )


def balanced_cohort_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Sample a reproducible evaluation cohort with equal numbers of deaths and survivors."""
    records = build_stay_records(
        load_tables(spark, data_dir, ["patient", "apache_result"])
    )
    eligible = records.filter(isnotnull(MORTALITY)).select(
        STAY_ID, outcome_label(records).alias("actual")
    )
    return balanced_sample(
        materialize(eligible), "actual", [EXPIRED, SURVIVED], STAY_ID, seed
    )
