"""Time-bounded lab and vital features that prevent future data from leaking into a model."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, xxhash64

from wardline.functions.times import interval, period_index
from wardline.operators.as_of import compute_state_as_of
from wardline.operators.features import ICU_FEATURE_SPEC
from wardline.operators.joins import enrich, lookup_join, enable_bloom_filter_joins
from wardline.operators.projection import union_by_name
from wardline.schema import STAY_ID
from wardline.sources.scratch import materialize
from wardline.sources.tables import load_tables


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's features from the rows received at or before the request time."""
    tables = load_tables(spark, data_dir, ["prediction_requests", "labs", "vitals"])
    spec = ICU_FEATURE_SPEC
    requests = tables["prediction_requests"].select(
        "request_id", STAY_ID, col("requested_at").alias("received_at")
    )
    as_of_states = compute_state_as_of(
        {spec.labs: tables["labs"], spec.vitals: tables["vitals"]},
        requests,
        STAY_ID,
        "received_at",
    )
    request_states = lookup_join(
        requests.distinct(), as_of_states, [STAY_ID, "received_at"]
    )
    return request_states.select("request_id", STAY_ID, *spec.measured())


def first_day_features(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each stay's features from its first day only, to avoid leaking length of stay."""
    tables = load_tables(spark, data_dir, ["patient", "labs", "vitals"])
    spec = ICU_FEATURE_SPEC
    measurements = [tables["labs"], tables["vitals"]]
    window_start = F.min("observed_at")
    window_bounds = [
        window_start.alias("first_observed_at"),
        (window_start + interval(span)).alias("end"),
    ]
    windows = union_by_name(measurements).groupBy(STAY_ID).agg(*window_bounds)

    # Each window overlaps two periods of length span. Joining on the period spreads a long stay across partitions.
    first_period = period_index("first_observed_at", span)
    windows = materialize(
        windows.withColumn(
            "period", explode(sequence(first_period, period_index("end", span)))
        )
    )

    def build_join_key(period: Column) -> Column:
        """Combine the stay id and period into one join key, because a Bloom filter tests a single key."""
        return xxhash64(col(STAY_ID).cast(windows.schema[STAY_ID].dataType)).bitwiseXOR(
            period
        )

    # This predicate holds for every window, but Spark won't build a Bloom filter without one.
    cutoffs = windows.filter(col("first_observed_at") < col("end"))
    cutoffs = cutoffs.select(
        build_join_key(col("period")).alias("_slot"), col(STAY_ID).alias("_stay"), "end"
    )

    def filter_to_first_day(df: DataFrame) -> DataFrame:
        join_condition = (
            build_join_key(period_index("observed_at", span)) == col("_slot")
        ) & (col(STAY_ID) == col("_stay"))
        return df.join(cutoffs, join_condition).filter(col("observed_at") < col("end"))

    merged_states = spec.state.merge(
        spec.row_states(*map(filter_to_first_day, measurements)), [STAY_ID]
    )
    stays = enrich(
        tables["patient"].select(STAY_ID),
        [windows.filter(col("period") == first_period), merged_states],
        STAY_ID,
    )
    with enable_bloom_filter_joins(spark):
        return materialize(stays.select(STAY_ID, "first_observed_at", *spec.measured()))
