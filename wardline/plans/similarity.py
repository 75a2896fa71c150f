"""Nearest-neighbour search and clustering of stays. Outcomes are not used to measure similarity."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from wardline.functions.csv_text import csv_header, csv_record, csv_values
from wardline.functions.text import build_stage_prompt
from wardline.operators.clustering import k_means
from wardline.operators.joins import enrich, lookup_join
from wardline.operators.neighbors import nearest_neighbors
from wardline.operators.outcomes import drop_outcomes, outcome_label
from wardline.operators.scaling import z_scores
from wardline.plans.features import read_features
from wardline.plans.prediction import INSTRUCTION
from wardline.schema import EXPIRED_FLAG, MORTALITY, STAY_ID
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.stored import StoredTable

EXAMPLE_FEATURES = ("age", "admissionheight", "admissionweight", "heartrate_max")
PROFILE_FEATURES = ("age", "admissionweight", "heartrate_mean", "heartrate_max")
EXAMPLES_HEADING = "Similar stays, and how they ended:\n"


def similar_stay_examples(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each stay's ``k`` nearest neighbours as few-shot examples, excluding stays with missing values."""
    stays = materialize(
        read_features(spark, data_dir)
        .select(STAY_ID, EXPIRED_FLAG, *EXAMPLE_FEATURES)
        .dropna()
    )
    return _find_neighbors_with_detail(
        stays, col(EXPIRED_FLAG).alias("neighbor_expired"), k
    )


def few_shot_prompts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Build each stay's prediction prompt, followed by its ``k`` nearest neighbours and their outcomes.

    Examples must have a known outcome and all similarity features, and never include the query stay.
    The query stay's missing features are imputed with the mean for the neighbour search.
    """
    stays = materialize(read_features(spark, data_dir))
    input_columns = drop_outcomes(stays).columns
    example_columns = [*input_columns, "outcome"]
    labelled = stays.withColumn("outcome", outcome_label(stays))
    is_eligible = reduce(and_, map(isnotnull, [MORTALITY, *EXAMPLE_FEATURES]))
    neighbors = _find_neighbors_with_detail(
        labelled, csv_values(example_columns).alias("line"), k, is_eligible
    ).groupBy(STAY_ID)
    neighbors = neighbors.agg(
        sort_array(collect_list(struct("position", "line")))["line"].alias("lines")
    )

    examples = concat(
        lit(EXAMPLES_HEADING), csv_header(example_columns), array_join("lines", "")
    )
    return enrich(stays, [neighbors], STAY_ID).select(
        STAY_ID,
        coalesce(array_size("lines"), lit(0)).alias("examples"),
        concat_ws(
            "\n", build_stage_prompt(INSTRUCTION, csv_record(input_columns)), examples
        ).alias("prompt"),
    )


def stay_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster stays into ``k`` clinical profiles, write each centroid and size, and return the assignments."""
    stays = materialize(
        read_features(spark, data_dir).select(STAY_ID, *PROFILE_FEATURES)
    )
    assignments, centroids = k_means(
        _with_feature_vector(stays, PROFILE_FEATURES).select(STAY_ID, "point"),
        STAY_ID,
        k,
    )
    coordinates = (
        get("centre", axis).alias(f"{name}_z")
        for axis, name in enumerate(PROFILE_FEATURES)
    )
    StoredTable(spark, output or new_scratch_folder(spark, "profiles")).replace(
        centroids.select("cluster_id", "size", *coordinates)
    )
    return assignments


def _find_neighbors_with_detail(
    stays: DataFrame, detail: Column, k: int, eligible: Column | None = None
) -> DataFrame:
    """Find each stay's nearest eligible neighbours and join each neighbour's ``detail`` column."""
    neighbors = materialize(
        nearest_neighbors(
            _with_feature_vector(stays, EXAMPLE_FEATURES), STAY_ID, k, eligible=eligible
        )
    )
    details = stays.select(col(STAY_ID).alias("neighbor_id"), detail)
    return lookup_join(neighbors, details, ["neighbor_id"]).select(
        *neighbors.columns, details.columns[-1]
    )


def _with_feature_vector(stays: DataFrame, features: Sequence[str]) -> DataFrame:
    return stays.withColumn("point", array(*z_scores(stays, features)))
