"""Examples of cleaning, aggregating, joining and writing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from wardline.operators.dedup import keep_any, keep_first
from wardline.operators.describe import (
    count_by,
    describe_schema,
    distinct_keys,
    head,
    shape,
)
from wardline.operators.features import build_stay_records
from wardline.operators.joins import enrich
from wardline.operators.outcomes import (
    attach_actual_label,
    is_expired,
    drop_outcomes,
    outcome_label,
)
from wardline.operators.projection import (
    select_existing_columns,
    union_by_name,
    to_numeric,
)
from wardline.operators.summaries import KeywordAggregator, MeasureAggregator
from wardline.schema import CRITICAL_LABS, EXPIRED_FLAG, MORTALITY, STAY_ID, VITAL_SIGNS
from wardline.sources.csv_files import read_csv, write_csv
from wardline.sources.publish import publish_table
from wardline.sources.scratch import new_scratch_folder
from wardline.sources.tables import load_tables, read_table


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each of the five clinical tables. Fails if any of them can't be loaded."""
    tables = load_tables(spark, data_dir)
    return union_by_name(
        shape(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def vitals_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the vitals table and whether it is empty."""
    return shape(read_table(spark, data_dir, "vitals"))


def lab_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the labs schema, which must include the columns required by the feature build."""
    return describe_schema(
        read_table(spark, data_dir, "labs"), required=[STAY_ID, "labname"]
    )


def first_patients(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the first ``n`` rows of ``patient``, ordered by stay id."""
    return head(read_table(spark, data_dir, "patient"), n, [STAY_ID])


def first_requested_stays(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the distinct stay ids in the ``n`` earliest rows of the request log."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return distinct_keys(head(requests, n, ["requested_at", "request_id"]), STAY_ID)


def monitored_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stay ids with at least one vitals reading."""
    return distinct_keys(read_table(spark, data_dir, "vitals"), STAY_ID)


def charted_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the standard vital sign columns that exist in this site's vitals table."""
    candidate_columns = [
        STAY_ID,
        "temperature",
        "respiration",
        "heartrate",
        "saturation",
    ]
    return select_existing_columns(
        read_table(spark, data_dir, "vitals"), candidate_columns
    )


def numeric_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the vitals readings to numbers. Invalid values become null."""
    return to_numeric(read_table(spark, data_dir, "vitals"), VITAL_SIGNS).select(
        "vitalid", *VITAL_SIGNS
    )


def first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome row with the lowest ``resultid`` for each stay."""
    return keep_first(
        read_table(spark, data_dir, "apache_result"), [STAY_ID], ["resultid"]
    )


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request log by ``request_id`` to remove resent rows."""
    return keep_any(read_table(spark, data_dir, "prediction_requests"), ["request_id"])


def flagged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome row's mortality text and derived expired flag."""
    return read_table(spark, data_dir, "apache_result").select(
        "resultid", MORTALITY, is_expired().alias(EXPIRED_FLAG)
    )


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stay to its first outcome row and its severity variables."""
    return build_stay_records(
        load_tables(spark, data_dir, ["patient", "apache_result", "apache_vars"])
    )


def blinded_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions with all outcome columns dropped."""
    return drop_outcomes(admissions(spark, data_dir))


def stay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth label for each stay."""
    records = admissions(spark, data_dir)
    return records.select(STAY_ID, outcome_label(records).alias("actual"))


def request_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth label for each row of the request log."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return attach_actual_label(requests, admissions(spark, data_dir)).select(
        "request_id", STAY_ID, "actual"
    )


def admissions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the admissions as CSV and read them back."""
    records = admissions(spark, data_dir)
    return read_csv(
        spark,
        write_csv(records, output or new_scratch_folder(spark, "admissions")),
        dict(records.dtypes),
    )


def published_admissions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the admissions as a named table and query it with SQL."""
    publish_table(
        admissions(spark, data_dir),
        "admissions",
        output or new_scratch_folder(spark, "admissions"),
        [STAY_ID],
    )
    return spark.sql("SELECT * FROM admissions")


def labs_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lab rows per stay id, including ids that are missing from ``patient``."""
    return count_by(read_table(spark, data_dir, "labs"), STAY_ID, "lab_count")


def labs_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a lab count to each ``patient`` row. The count is null, not 0, for stays with no labs."""
    return enrich(
        read_table(spark, data_dir, "patient"), [labs_per_id(spark, data_dir)], STAY_ID
    )


def critical_lab_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which critical lab tests each stay had."""
    tables = load_tables(spark, data_dir, ["patient", "labs"])
    aggregator = KeywordAggregator("labname", CRITICAL_LABS, count_as="lab_count")
    stays = enrich(
        tables["patient"], [aggregator.states(tables["labs"], [STAY_ID])], STAY_ID
    )
    return stays.select(STAY_ID, *aggregator.feature_columns()).drop("lab_count")


def vitals_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded mean and exact maximum of each vital sign per stay."""
    return MeasureAggregator(VITAL_SIGNS).summarize(
        read_table(spark, data_dir, "vitals").filter(isnotnull(STAY_ID)), [STAY_ID]
    )


def temperature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum temperature, to two decimal places, for stays with temperature readings."""
    temperature_readings = read_table(spark, data_dir, "vitals").dropna(
        subset=[STAY_ID, "temperature"]
    )
    return MeasureAggregator(("temperature",), round_max=True).summarize(
        temperature_readings, [STAY_ID]
    )
