"""Examples of filtering stays, vitals and lab rows with a single typed predicate."""

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.text import contains_keyword
from wardline.operators.filters import filter_rows
from wardline.operators.outcomes import is_expired
from wardline.recipes.tables import admissions
from wardline.schema import EXPIRED_FLAG, MORTALITY, LENGTH_OF_STAY
from wardline.sources.tables import read_table


def women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose gender is exactly "Female"."""
    return filter_rows(admissions(spark, data_dir), "gender", "==", "Female")


def not_plainly_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays with an outcome other than "ALIVE". Null outcomes are excluded."""
    return filter_rows(admissions(spark, data_dir), MORTALITY, "!=", "ALIVE")


def long_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays longer than seven days."""
    return filter_rows(admissions(spark, data_dir), LENGTH_OF_STAY, ">", 7.0)


def heights_in_other_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose admission height is too low to be in centimetres."""
    return filter_rows(admissions(spark, data_dir), "admissionheight", "<", 100.0)


def oldest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients aged 80 or older."""
    return filter_rows(admissions(spark, data_dir), "age", ">=", 80)


def youngest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients aged 40 or younger."""
    return filter_rows(admissions(spark, data_dir), "age", "<=", 40)


def from_mean_age(
    spark: SparkSession, data_dir: str, mean_age: float = 62.4
) -> DataFrame:
    """Return patients at or above a study's mean age, truncated to match the integer age column."""
    return filter_rows(admissions(spark, data_dir), "age", ">=", mean_age)


def over_bed_limit(
    spark: SparkSession, data_dir: str, kilograms: str = "112.5"
) -> DataFrame:
    """Return patients above a weight threshold given as a string."""
    return filter_rows(admissions(spark, data_dir), "admissionweight", ">", kilograms)


def by_outcome_answer(
    spark: SparkSession, data_dir: str, answer: str = "Yes"
) -> DataFrame:
    """Return stays whose expired flag matches ``answer``, a yes/no string coerced to a boolean."""
    return filter_rows(
        admissions(spark, data_dir).withColumn(EXPIRED_FLAG, is_expired()),
        EXPIRED_FLAG,
        "==",
        answer,
    )


def pegged_heart_rates(
    spark: SparkSession, data_dir: str, top_of_scale: int = 300
) -> DataFrame:
    """Return readings at the monitor's maximum heart rate, which is cast to match the export's string column."""
    return filter_rows(
        read_table(spark, data_dir, "vitals"), "heartrate", "==", top_of_scale
    )


def deaths_in_any_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose outcome text starts with a term for death, matched by regex."""
    return filter_rows(
        admissions(spark, data_dir),
        MORTALITY,
        "contains",
        "^ *(EXPIRED|[Ee]xpired|DECEASED)",
    )


def round_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose age is a round number, which may be an estimate."""
    return filter_rows(admissions(spark, data_dir), "age", "in", [40, 50, 60, 70, 80])


def lactate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab rows whose name contains "lactate" (case-insensitive)."""
    return read_table(spark, data_dir, "labs").filter(
        contains_keyword("labname", "lactate")
    )
