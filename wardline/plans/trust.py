"""Model validation: fact-check cited key factors and measure feature drift between sites."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    exists,
    explode_outer,
    from_json,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from wardline.functions.columns import named
from wardline.functions.text import contains_keyword
from wardline.operators.dedup import keep_last
from wardline.operators.filters import build_predicate
from wardline.operators.joins import lookup_join
from wardline.operators.projection import explode_non_null, union_by_name
from wardline.operators.replies import parse_responses
from wardline.plans.features import load_or_build_features
from wardline.plans.payloads import payload_records
from wardline.schema import FEATURE_SCHEMA, STAY_ID
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import read_table

Claims = Mapping[str, tuple[str, str, object]]

# Maps each phrase that models cite to the predicate a record must satisfy for the claim to be true.
CLAIMS: Claims = {
    "lactate was measured": ("has_lactate", "==", True),
    "no lactate ordered": ("has_lactate", "==", False),
    "peak pulse ≥ 130": ("heartrate_max", ">=", 130),
    "temperature above 38.5 °C": ("temperature_max", ">", 38.5),
}

# Number of evenly spaced quantiles used to approximate a distribution. Rank error is a tenth of their spacing.
_QUANTILES = 1_000


def verify_claims(
    responses: DataFrame, features: DataFrame, claims: Claims = CLAIMS
) -> DataFrame:
    """Return one row per distinct response and cited ``phrase``, with the feature ``value`` and a ``holds`` flag.

    Both ``value`` and ``holds`` are null if the stay is unknown or the feature is null.
    """

    def match_phrase(phrase: str) -> Column:
        return when(
            exists("key_factors", lambda factor: contains_keyword(factor, phrase)),
            phrase,
        )

    def evaluate_claim(column: str, operator: str, value: object) -> Column:
        return struct(
            named(column).cast("string").alias("value"),
            build_predicate(features, column, operator, value).alias("holds"),
        )

    cited_claims = explode_non_null(
        parse_responses(responses), array(*map(match_phrase, claims)), "phrase"
    )
    facts = map_from_arrays(
        lit(list(claims)),
        array(*(evaluate_claim(*condition) for condition in claims.values())),
    )
    claims_with_facts = lookup_join(
        cited_claims.select("reply_id", "model", STAY_ID, "phrase").distinct(),
        features.select(STAY_ID, facts.alias("facts")),
        [STAY_ID],
    )
    return claims_with_facts.withColumn("fact", col("facts")[col("phrase")]).select(
        "reply_id", "model", STAY_ID, "phrase", "fact.*"
    )


def key_factor_fact_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: str | None = None,
    claims: Claims = CLAIMS,
) -> DataFrame:
    """Count supported, contradicted and unverifiable claims per model and phrase, and write the contradicted ones."""
    checked_claims = materialize(
        verify_claims(
            read_table(spark, data_dir, "model_replies"),
            load_or_build_features(spark, data_dir, features),
            claims,
        )
    )
    is_supported = col("holds")
    StoredTable(spark, output or new_scratch_folder(spark, "contradicted")).replace(
        checked_claims.filter(~is_supported).drop("holds")
    )
    return checked_claims.groupBy("model", "phrase").agg(
        count("*").alias("replies"),
        count_if(is_supported).alias("supported"),
        count_if(~is_supported).alias("contradicted"),
        count_if(is_supported.isNull()).alias("unverifiable"),
    )


def compute_feature_drift(
    local: DataFrame, other: DataFrame, columns: list[str]
) -> DataFrame:
    """Compare numeric or boolean columns by non-null count, null count and Kolmogorov-Smirnov ``distance``.

    Each table is reduced to quantile sketches in one pass, so no column is ever sorted. Counts are
    exact. The distance is accurate to about 0.001, and is null if either table has no non-null values.
    """
    ranks = from_json(
        lit(str([(i + 0.5) / _QUANTILES for i in range(_QUANTILES)])), "array<double>"
    )

    def build_sketch(side: str, df: DataFrame, sign: int) -> DataFrame:
        def summarize_column(name: str) -> Column:
            value = named(name).cast("double")
            counts = count(value).alias(f"{side}_values"), count_if(
                value.isNull()
            ).alias(f"{side}_nulls")
            return struct(
                lit(name).alias("column_name"),
                *counts,
                percentile_approx(value, ranks, 10 * _QUANTILES).alias("quantiles"),
            )

        summaries = df.agg(
            array(*map(summarize_column, columns)).alias("columns")
        ).select(inline("columns"))
        return summaries.withColumns(
            {"x": explode_outer("quantiles"), "step": lit(sign)}
        ).drop("quantiles")

    cumulative_diff = F.sum("step").over(Window.partitionBy("column_name").orderBy("x"))
    cdf_diffs = union_by_name(
        [build_sketch("local", local, 1), build_sketch("other", other, -1)]
    ).withColumn("lead", cumulative_diff)
    counts = (
        F.max(name).alias(name)
        for name in ("local_values", "local_nulls", "other_values", "other_nulls")
    )
    distance = when(bool_and(isnotnull("x")), F.max(F.abs("lead")) / _QUANTILES)
    return cdf_diffs.groupBy("column_name").agg(*counts, distance.alias("distance"))


def site_feature_drift(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Measure drift between the local features and another site's latest record per stay."""
    records = payload_records(spark, data_dir).dropna(subset=STAY_ID)
    latest_records = keep_last(records, [STAY_ID], ["payload_id", -col("position")])
    columns = [
        name
        for name, dtype in FEATURE_SCHEMA.items()
        if dtype != "string" and name != STAY_ID
    ]
    return compute_feature_drift(
        load_or_build_features(spark, data_dir, features), latest_records, columns
    )
