"""Reports on the content and format compliance of logged model responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from wardline.functions.columns import safe_divide
from wardline.functions.text import ascii_lower, preview
from wardline.operators.joins import lookup_join
from wardline.operators.ranking import top_per_group
from wardline.operators.replies import (
    is_valid_prediction,
    format_factors,
    parse_responses,
    classify_response_format,
)
from wardline.operators.retries import (
    make_replay_attempt,
    retry_until_valid,
    get_earliest_responses,
)
from wardline.schema import EXPIRED, STAY_ID, SURVIVED, UNKNOWN
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import load_tables, read_table


def reply_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prediction, key factors and a text preview from each response."""
    parsed_df = parse_responses(read_table(spark, data_dir, "model_replies"))
    fields = ["reply_id", "parsed", "predicted", "key_factors"]
    deduplicated_df = parsed_df.select(
        *fields, preview("reply").alias("preview")
    ).distinct()
    return deduplicated_df.select(
        *fields, format_factors().alias("factors_text"), "preview"
    )


def reply_defect_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count responses by model and format verdict, and quarantine malformed ones in ``output``."""
    responses_df = read_table(spark, data_dir, "model_replies")
    is_malformed = col("verdict") != "ok"
    classified_df = parse_responses(responses_df).select(
        *responses_df.columns, classify_response_format().alias("verdict")
    )
    # Null out the text of valid responses to reduce shuffle size; only quarantined rows need it.
    classified_df = materialize(
        classified_df.withColumn("reply", when(is_malformed, col("reply"))).distinct()
    )
    StoredTable(spark, output or new_scratch_folder(spark, "defects")).replace(
        classified_df.filter(is_malformed)
    )
    return classified_df.groupBy("model", "verdict").agg(
        count("*").alias("replies"), F.min("reply_id").alias("first_reply_id")
    )


def key_factor_ranking(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequently cited key factors for each predicted outcome."""
    valid_df = parse_responses(read_table(spark, data_dir, "model_replies")).filter(
        is_valid_prediction()
    )
    factors = array_distinct(
        transform("key_factors", lambda factor: ascii_lower(trim(factor)))
    )
    responses_df = valid_df.select(
        "reply_id", "predicted", factors.alias("factors")
    ).distinct()
    exploded_df = responses_df.select(
        "predicted", explode("factors").alias("factor")
    ).filter(col("factor") != "")
    counts_df = exploded_df.groupBy("predicted", "factor").agg(
        count("*").alias("replies")
    )
    ranked_df = top_per_group(counts_df, ["predicted"], [desc("replies"), "factor"], n)
    return ranked_df.select("predicted", "position", "factor", "replies")


def get_latest_votes(responses_df: DataFrame) -> DataFrame:
    """Return each model's latest valid prediction per request as ``vote``, or null if there is none."""
    order_key = when(is_valid_prediction(), struct("replied_at", "reply_id"))
    return (
        parse_responses(responses_df)
        .groupBy("request_id", "model")
        .agg(max_by("predicted", order_key).alias("vote"))
    )


def model_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority-vote prediction for each request, or ``UNKNOWN`` on a tie."""
    votes_by_request = get_latest_votes(
        read_table(spark, data_dir, "model_replies")
    ).groupBy("request_id")
    vote_counts_df = votes_by_request.agg(
        count_if(col("vote") == EXPIRED).alias("expired_votes"),
        count_if(col("vote") == SURVIVED).alias("survived_votes"),
    )
    margin = col("expired_votes") - col("survived_votes")
    return vote_counts_df.withColumn(
        "predicted",
        when(margin > 0, EXPIRED).when(margin < 0, SURVIVED).otherwise(UNKNOWN),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate for each pair of models on the requests that both answered.

    Requests are pre-aggregated by vote pattern, so model pairs are generated per pattern rather
    than per request. Three models produce at most 27 patterns.
    """
    votes_df = get_latest_votes(read_table(spark, data_dir, "model_replies")).filter(
        isnotnull("vote")
    )
    vote_pattern = sort_array(
        collect_list(struct("model", (col("vote") == EXPIRED).alias("expired")))
    )
    pattern_counts_df = (
        votes_df.groupBy("request_id")
        .agg(vote_pattern.alias("ballot"))
        .groupBy("ballot")
        .count()
    )
    remaining_votes = F.slice("ballot", col("index") + 2, size("ballot"))
    pairs_df = pattern_counts_df.select(
        "*", posexplode("ballot").alias("index", "a")
    ).withColumn("b", explode(remaining_votes))

    a, b = col("a.expired"), col("b.expired")
    conditions = {
        "both_expired": a & b,
        "both_survived": ~a & ~b,
        "only_a_expired": a & ~b,
        "only_b_expired": ~a & b,
    }
    totals_df = pairs_df.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("count").alias("requests"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return totals_df.withColumn(
        "agreement",
        safe_divide(col("both_expired") + col("both_survived"), col("requests")),
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no valid prediction yet, to be processed in the next run."""
    tables = load_tables(spark, data_dir, ["prediction_requests", "patient"])
    requests_df = tables["prediction_requests"].select("request_id", STAY_ID)
    responses_by_request = parse_responses(
        read_table(spark, data_dir, "model_replies")
    ).groupBy("request_id")
    history_df = responses_by_request.agg(
        bool_or(is_valid_prediction()).alias("answered"),
        count_distinct("reply_id").alias("attempts"),
        F.max("replied_at").alias("last_replied_at"),
    )
    pending_df = (
        requests_df.distinct()
        .join(history_df, "request_id", "left")
        .filter(~col("answered").eqNullSafe(True))
    )
    known_stays_df = tables["patient"].select(STAY_ID, lit(True).alias("known_stay"))
    enriched_df = lookup_join(pending_df, known_stays_df, [STAY_ID]).fillna(
        {"known_stay": False, "attempts": 0}
    )
    return enriched_df.select(
        "request_id", STAY_ID, "known_stay", "attempts", "last_replied_at"
    )


def replay_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate up to three attempts per request and model by replaying logged responses."""
    keys = ["request_id", "model"]
    responses_df = get_earliest_responses(
        read_table(spark, data_dir, "model_replies"), keys
    )
    requests_df = responses_df.filter(col("position") == 1).select(*keys)
    results_df = retry_until_valid(
        requests_df, keys, make_replay_attempt(responses_df, keys)
    ).answers
    return results_df.select(
        *keys, col("attempts").alias("rounds"), "reply_id", "predicted"
    )
