"""Single-pass summary statistics for the large ``labs`` and ``vitals`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from wardline.operators.describe import count_by
from wardline.operators.features import build_stay_records
from wardline.operators.outcomes import is_expired
from wardline.operators.projection import union_by_name, to_numeric
from wardline.schema import EXPIRED_FLAG, STAY_ID, VITAL_SIGNS
from wardline.sources.tables import load_tables, read_table

PERCENTILES = (5, 25, 50, 75, 95)

# KLL sketches of this size have a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096
# Theta sketches of this size are exact up to 2**14 distinct ids and have a standard error of 0.8% above that.
_SKETCH_BITS = 14


def approx_stays_per_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stays per lab test, to help choose which tests get a flag column.

    A theta sketch depends only on the set of ids, so duplicates and row order do not affect the estimate.
    """
    labs = read_table(spark, data_dir, "labs").filter(isnotnull("labname"))
    approx_stays = theta_sketch_estimate(theta_sketch_agg(STAY_ID, _SKETCH_BITS))
    return labs.groupBy("labname").agg(
        count("*").alias("row_count"), approx_stays.alias("approx_stays")
    )


def approx_vitals_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of each vital sign, grouped by mortality outcome.

    Readings are pre-aggregated into a mergeable sketch per stay before being joined to the outcomes.
    """
    tables = load_tables(spark, data_dir, ["vitals", "patient", "apache_result"])
    outcomes = build_stay_records(tables).select(
        STAY_ID, is_expired().alias(EXPIRED_FLAG)
    )
    readings = to_numeric(tables["vitals"], VITAL_SIGNS).groupBy(STAY_ID)
    sketches = readings.agg(
        *(
            kll_sketch_agg_double(sign, _QUANTILE_SKETCH_SIZE).alias(sign)
            for sign in VITAL_SIGNS
        )
    )
    merge_exprs = (
        struct(
            lit(sign).alias("measure"),
            kll_merge_agg_double(sign, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for sign in VITAL_SIGNS
    )
    groups = (
        sketches.join(outcomes, STAY_ID)
        .groupBy(EXPIRED_FLAG)
        .agg(array(*merge_exprs).alias("measures"))
    )
    measures = groups.select(EXPIRED_FLAG, inline("measures")).withColumn(
        "value_count", kll_sketch_get_n_double("sketch")
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in PERCENTILES])
    )
    by_percentile = explode(
        when(col("value_count") > 0, map_from_arrays(lit(list(PERCENTILES)), estimates))
    )
    return measures.select("*", by_percentile.alias("percentile", "estimate")).select(
        "measure", EXPIRED_FLAG, "percentile", "value_count", "estimate"
    )


def heavy_stays(spark: SparkSession, data_dir: str, one_in: int = 1_000) -> DataFrame:
    """Find stays with at least ``1 / one_in`` of the lab or vitals rows, which suggests misassigned data.

    Partial aggregation before the shuffle makes exact counts cheap enough that no
    sketch is needed.
    """

    def find_hot_keys(name: str, df: DataFrame) -> DataFrame:
        counts = count_by(df, STAY_ID, "approx_rows")
        total = counts.agg(F.sum("approx_rows")).scalar()
        with_total = counts.select(
            lit(name).alias("table_name"),
            STAY_ID,
            "approx_rows",
            total.alias("total_rows"),
        )
        return with_total.filter(col("approx_rows") * one_in >= col("total_rows"))

    return union_by_name(
        find_hot_keys(name, df)
        for name, df in load_tables(spark, data_dir, ["labs", "vitals"]).items()
    )
