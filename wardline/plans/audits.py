"""Data quality checks to run on the clinical exports before a build."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wardline.operators.dedup import keep_any
from wardline.operators.describe import shape
from wardline.operators.outcomes import is_expired
from wardline.operators.projection import (
    missing_to_null,
    explode_non_null,
    union_by_name,
)
from wardline.plans.features import read_features
from wardline.schema import (
    CLINICAL_TABLES,
    PLAUSIBLE_RANGES,
    EXPORT_FILES,
    MORTALITY,
    STAY_ID,
    LENGTH_OF_STAY,
)
from wardline.sources.csv_files import load_export
from wardline.sources.csv_inference import read_csv_inferred
from wardline.sources.tables import (
    MissingInputError,
    Tables,
    load_dataset,
    load_tables,
    read_table,
    create_small_table,
)

# Nonstandard units found in the exports, mapped to the affected measure and a conversion to its standard unit.
_UNIT_CONVERSIONS = {
    "metres": ("admissionheight", lambda height: height * 100),
    "inches": ("admissionheight", lambda height: height * 2.54),
    "fahrenheit": ("temperature", lambda degrees: (degrees - 32) / 1.8),
}
_PROFILE_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "position": "int",
    "data_type": "string",
    "row_count": "bigint",
    "missing_count": "bigint",
}


def check_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report which files of a CSV export are ``missing``, or each table's row and column counts if all exist."""
    try:
        tables = load_export(spark, export_dir)
    except MissingInputError as error:
        schema = {
            "table_name": "string",
            "missing": "boolean",
            "row_count": "bigint",
            "column_count": "bigint",
        }
        return create_small_table(
            spark,
            [(name, name in error.missing, None, None) for name in EXPORT_FILES],
            schema,
        )
    return union_by_name(
        shape(table).select(
            lit(name).alias("table_name"),
            lit(False).alias("missing"),
            "row_count",
            "column_count",
        )
        for name, table in tables.items()
    )


def infer_export_schemas(
    spark: SparkSession, export_dir: str, view_prefix: str = "export_"
) -> DataFrame:
    """Load a CSV export as temp views with inferred schemas, and report each column's type and missing count."""

    def load_and_profile(name: str, path: str) -> DataFrame:
        table, column_profiles = read_csv_inferred(spark, path)
        table.createOrReplaceTempView(view_prefix + name)
        return create_small_table(
            spark,
            [(name, *astuple(profile)) for profile in column_profiles],
            _PROFILE_SCHEMA,
        )

    return union_by_name(
        load_dataset(spark, export_dir, EXPORT_FILES, load_and_profile).values()
    )


def result_keep_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the outcome export to one intact row per stay, with the original row count as ``copies``."""
    results = keep_any(
        read_table(spark, data_dir, "apache_result"), [STAY_ID], count_as="copies"
    )
    return results.select(STAY_ID, "resultid", MORTALITY, LENGTH_OF_STAY, "copies")


def result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with conflicting outcome rows, where it matters which row deduplication keeps."""
    results = missing_to_null(read_table(spark, data_dir, "apache_result")).filter(
        isnotnull(STAY_ID)
    )
    versions = results.groupBy(STAY_ID, MORTALITY, LENGTH_OF_STAY).agg(
        count("*").alias("copies"), F.min("resultid").alias("first_resultid")
    )
    stays = versions.groupBy(STAY_ID).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_resultid").alias("first_resultid"),
        (bool_or(is_expired()) & ~bool_and(is_expired())).alias("label_conflict"),
    )
    return stays.filter(col("versions") > 1)


def all_stay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay id in the dataset, with flags showing which of the five tables contain it."""
    counts = count_rows_per_stay(load_tables(spark, data_dir)).filter(
        isnotnull(STAY_ID)
    )
    return counts.select(
        STAY_ID, *((col(name) > 0).alias(f"in_{name}") for name in CLINICAL_TABLES)
    )


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each table's join keys, counting rows the join to ``patient`` would drop and stays with no match."""
    tables = load_tables(spark, data_dir)
    child_tables = {name: table for name, table in tables.items() if name != "patient"}
    has_id = isnotnull(STAY_ID)
    has_patient = col("patient") > 0
    is_orphan = has_id & ~has_patient

    def build_key_metrics(name: str) -> Column:
        row_count = col(name)
        return struct(
            lit(name).alias("table_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_id, row_count)).alias("null_key_rows"),
            F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan & (row_count > 0)).alias("orphan_stays"),
            count_if(has_patient & (row_count == 0)).alias("stays_without_rows"),
            F.max(when(has_id, row_count)).alias("max_rows_per_stay"),
        )

    metrics = (
        count_rows_per_stay(tables)
        .agg(array(*map(build_key_metrics, child_tables)).alias("tables"))
        .select(inline("tables"))
    )
    distinct_ids = union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count_distinct(table.columns[0]).alias("distinct_ids"),
        )
        for name, table in child_tables.items()
    )
    duplicate_count = (col("row_count") - col("distinct_ids")).alias("repeated_rows")
    audit = metrics.join(distinct_ids, "table_name")
    return audit.select(
        "table_name", "row_count", duplicate_count, *metrics.columns[2:]
    ).fillna(0)


def implausible_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values outside their clinically plausible range, which would mislead a model.

    If a unit conversion brings a value into range, include the likely unit and the converted value.
    """

    def check_range(feature: str, lower: float, upper: float) -> Column:
        value = col(feature).cast("double")
        conversion = lit(None).cast("struct<likely_unit: string, converted: double>")
        for unit, (measure, convert) in _UNIT_CONVERSIONS.items():
            if feature.startswith(measure):
                candidate = struct(
                    lit(unit).alias("likely_unit"), convert(value).alias("converted")
                )
                conversion = when(
                    convert(value).between(lower, upper), candidate
                ).otherwise(conversion)
        violation = struct(
            lit(feature).alias("feature"),
            value.alias("value"),
            conversion.alias("reading"),
        )
        return when(~value.between(lower, upper), violation)

    violations = array(
        *(
            check_range(name, lower, upper)
            for name, (lower, _, upper) in PLAUSIBLE_RANGES.items()
        )
    )
    violations_df = explode_non_null(
        read_features(spark, data_dir), violations, "found"
    )
    return violations_df.select(
        STAY_ID, "found.feature", "found.value", "found.reading.*"
    )


def count_rows_per_stay(tables: Tables) -> DataFrame:
    """Count rows per stay id, including null, with one count column per table. Uses a single shuffle."""
    tagged_ids = union_by_name(
        table.select(STAY_ID, lit(True).alias(name)) for name, table in tables.items()
    )
    return tagged_ids.groupBy(STAY_ID).agg(
        *(count(name).alias(name) for name in tables)
    )
