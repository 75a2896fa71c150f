"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.json_text import json_record
from wardline.models.config import OFFLINE_CONFIG, ModelChoice, parse_model_config
from wardline.operators.describe import describe_schema, head
from wardline.operators.filters import filter_rows
from wardline.operators.outcomes import summarize_scores
from wardline.operators.saved_filters import parse_strict_json
from wardline.plans import (
    answers,
    audits,
    blog,
    cohorts,
    estimates,
    features,
    filtering,
    flows,
    learning,
    measurements,
    nutrition,
    payloads,
    prediction,
    replies,
    scoring,
    similarity,
    timed_features,
    trust,
    upkeep,
)
from wardline.plans.deliveries import CurrentPredictions, LiveFeatureTable
from wardline.schema import STAY_ID
from wardline.session import build_session
from wardline.sources.json_files import write_json
from wardline.sources.tables import load_tables, read_table
from wardline.sources.versions import VersionLog, replacing
from wardline.streaming.measurements import (
    keep_features_live,
    summarize_vitals,
    track_labs,
)
from wardline.streaming.nutrition import serve_meal_plans
from wardline.streaming.payloads import take_in_payloads
from wardline.streaming.predictions import match_replies, score_daily, serve_predictions
from wardline.streaming.runtime import read_stream

log = logging.getLogger(__name__)

REPORTS = {
    report.__name__: report
    for report in (
        answers.published_table_answers,
        audits.all_stay_ids,
        audits.implausible_features,
        audits.input_key_audit,
        audits.result_conflicts,
        audits.result_keep_any,
        cohorts.balanced_cohort_sample,
        cohorts.cohort_extract,
        cohorts.cohort_lookup,
        cohorts.cohort_manifest,
        cohorts.first_stay_ids,
        cohorts.stay_lookup_json,
        estimates.approx_stays_per_lab,
        estimates.approx_vitals_quantiles,
        estimates.heavy_stays,
        features.feature_profile,
        features.leak_free_json_export,
        filtering.filter_cohort_outcomes,
        filtering.filter_request_answers,
        filtering.filter_request_validation,
        learning.length_of_stay_model,
        learning.models_against_baselines,
        learning.mortality_logistic_fit,
        learning.mortality_risk_model,
        learning.risk_key_factors,
        measurements.critical_lab_rows,
        measurements.critical_lab_values,
        measurements.mortality_by_lab_flag,
        measurements.vitals_stats_rounded,
        nutrition.case_note_fields,
        payloads.payload_leak_free_context,
        payloads.payload_outcome_label,
        payloads.payload_records,
        payloads.payload_triage,
        prediction.prediction_prompts,
        replies.key_factor_ranking,
        replies.model_agreement,
        replies.model_majority_vote,
        replies.replay_retries,
        replies.reply_defect_audit,
        replies.reply_fields,
        replies.unanswered_requests,
        scoring.accuracy_bootstrap_interval,
        scoring.accuracy_by_subgroup,
        scoring.model_accuracy,
        scoring.reply_scoring,
        scoring.score_confusion,
        similarity.few_shot_prompts,
        similarity.similar_stay_examples,
        similarity.stay_clusters,
        timed_features.first_day_features,
        timed_features.point_in_time_features,
        trust.key_factor_fact_check,
        trust.site_feature_drift,
    )
}

ARGUMENTS = {
    "data": {"help": "folder of Parquet tables, each named <table>.parquet"},
    "export": {"help": "folder of the five CSV exports"},
    "features": {"help": "output folder of a job that builds the feature table"},
    "landing": {
        "help": "folder with a subfolder per table, in which Parquet files arrive"
    },
    "output": {"help": "folder for the results"},
    "name": {"choices": REPORTS, "metavar": "name", "help": ", ".join(REPORTS)},
    "label": {"help": "name of the delivery; one that is already merged is skipped"},
    "csv": {"help": "CSV file, or folder of them"},
    "flow": {"type": Path, "help": "TOML file that defines the tasks and their models"},
    "texts": {"help": "Parquet table with the columns id and text"},
    "delivery": {
        "type": int,
        "help": "number of the delivery; one that is already merged is skipped",
    },
    "--features": {
        "help": "use the feature table stored in this folder, if the report can"
    },
    "column": {},
    "operator": {"help": "==, !=, >, <, >=, <=, contains or in"},
    "value": {"help": "JSON, or else plain text"},
    "-n": {"type": int, "default": features.HEAD_ROWS},
    "--no-line-breaks": {
        "action": "store_true",
        "help": "no field holds a line break, which saves a pass",
    },
    "--commits": {
        "type": int,
        "default": 1,
        "help": "store the replies in this many steps",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "ask again where an earlier call failed",
    },
    "--voice": {"default": blog.BlogModels.voice},
    "--every": {
        "help": 'keep running at this interval, such as "1 minute"; by default, catch up and stop'
    },
    "--files-per-batch": {
        "type": int,
        "help": "take a backlog in batches of this many files",
    },
}
STREAMING_ARGUMENTS = ("--every", "--files-per-batch")

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``ARGUMENTS``. "models" requires --models or --offline."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@command("data", "output")
def build(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from Parquet tables."""
    features.feature_table(spark, args.data, args.output)


@command("export", "output", "--no-line-breaks")
def build_csv(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from CSV exports, and write it as CSV."""
    features.build_from_export(
        spark, args.export, args.output, line_breaks=not args.no_line_breaks
    )


@command("export")
def check_export(spark: SparkSession, args: Namespace) -> None:
    """Show the size of each CSV export, or report it as missing."""
    _print_json_lines(audits.check_export(spark, args.export))


@command("export")
def infer_export(spark: SparkSession, args: Namespace) -> None:
    """Show the inferred type and missing values for each column of the CSV exports."""
    _print_json_lines(audits.infer_export_schemas(spark, args.export))


@command("csv", "output", "--no-line-breaks")
def ingest_vitals(spark: SparkSession, args: Namespace) -> None:
    """Load a monitor export into a typed table."""
    measurements.ingest_vitals(
        spark, args.csv, args.output, line_breaks=not args.no_line_breaks
    )


@command("data", "label", "output")
def merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of stays, labs and vitals into a live feature table."""
    tables = load_tables(spark, args.data)
    live_table = LiveFeatureTable(spark, args.output)
    live_table.admit(tables)
    merged = live_table.merge_delivery(tables["labs"], tables["vitals"], args.label)
    log.info(
        "Delivery %s %s", args.label, "is merged" if merged else "was merged before"
    )


@command("data", "label", "output")
def merge_replies(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of model replies into the table of current predictions."""
    CurrentPredictions(spark, args.output).merge_replies(
        read_table(spark, args.data, "model_replies"), args.label
    )


@command("features")
def schema(spark: SparkSession, args: Namespace) -> None:
    """Show the schema of a feature table."""
    _print_json_lines(
        describe_schema(
            features.open_features(spark, args.features), required=[STAY_ID]
        )
    )


@command("features", "-n")
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the first records of a feature table."""
    _print_json_lines(
        head(features.open_features(spark, args.features), args.n, [STAY_ID])
    )


@command("features", "column", "operator", "value", "output")
def select(spark: SparkSession, args: Namespace) -> None:
    """Write the records that match a single typed filter as JSON."""
    value = parse_strict_json(args.value)
    features_df = features.open_features(spark, args.features)
    filtered_df = filter_rows(
        features_df, args.column, args.operator, args.value if value is None else value
    )
    print(write_json(filtered_df, args.output))


@command("data", "features", "output", "models", "--commits", "--retry-failed")
def predict(spark: SparkSession, args: Namespace) -> None:
    """Generate and score predictions for requests that are not yet in the output."""
    models = _load_models(args)
    scored_df = prediction.run_predictions(
        read_table(spark, args.data, "prediction_requests"),
        features.open_features(spark, args.features),
        models["predictor"],
        args.output,
        models.limits,
        commits=args.commits,
        retry_failed=args.retry_failed,
    )
    _print_json_lines(summarize_scores(scored_df))


@command("data", "features", "output")
def answer(spark: SparkSession, args: Namespace) -> None:
    """Run all saved filters and lookups against a stored feature table."""
    request_tables = load_tables(
        spark, args.data, ["filter_requests", "prediction_requests"]
    )
    _print_json_lines(
        answers.process_requests(
            spark, args.features, *request_tables.values(), args.output
        )
        .groupBy("kind", "status")
        .count()
    )


@command("data", "output", "models")
def predict_payloads(spark: SparkSession, args: Namespace) -> None:
    """Generate predictions from fetched JSON payloads, and save the replies and scores."""
    models = _load_models(args)
    payloads_df = read_table(spark, args.data, "record_payloads")
    _print_json_lines(
        summarize_scores(
            prediction.run_payload_predictions(
                payloads_df, models["predictor"], args.output, models.limits
            )
        )
    )


@command("features", "output", "models")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh predictions whose stay record or model settings have changed."""
    models = _load_models(args)
    features_df = features.open_features(spark, args.features)
    history_df = upkeep.refresh_predictions(
        features_df, models["predictor"], args.output, models.limits
    )
    _print_json_lines(
        history_df.groupBy("run", "flipped").count().orderBy("run", "flipped")
    )


@command("data", "delivery", "output")
def merge_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Store a delivery's replies, and score all stored replies against its outcomes."""
    tables = load_tables(
        spark, args.data, ["model_replies", "patient", "apache_result"]
    )
    scorer = upkeep.IncrementalScorer(spark, args.output)
    scorer.admit(tables["model_replies"], tables["patient"])
    scorer.merge_outcomes(tables["apache_result"], args.delivery)
    _print_json_lines(scorer.standings.read().orderBy("delivery", "model"))


@command("texts", "flow", "output")
def run_flow(spark: SparkSession, args: Namespace) -> None:
    """Run a user-defined DAG of model tasks over a table of texts."""
    _log_failures(
        flows.run_flow(spark.read.parquet(args.texts), args.flow, args.output)
    )


@command("data", "output", "models")
def plan_meals(spark: SparkSession, args: Namespace) -> None:
    """Write an assessment and a meal plan for each case note."""
    models = _load_models(args)
    notes_df = read_table(spark, args.data, "case_notes")
    meal_plans_df = nutrition.run_nutrition_plans(
        notes_df, models["assessor"], models["planner"], args.output, models.limits
    )
    _print_json_lines(meal_plans_df.groupBy("failed_stage").count())


@command("data", "output", "models", "--voice")
def make_media(spark: SparkSession, args: Namespace) -> None:
    """Generate the blog posts, header images and voice-overs that are not yet in the output."""
    models = _load_models(args)
    role_models = [
        models[role] for role in ("writer", "describer", "painter", "speaker")
    ]
    briefs_df = read_table(spark, args.data, "topic_briefs")
    _log_failures(
        blog.run_blog_media(
            briefs_df,
            blog.BlogModels(*role_models, args.voice, models.limits),
            args.output,
        )
    )


@command("name", "data", "output", "--features")
def report(spark: SparkSession, args: Namespace) -> None:
    """Write a report as Parquet to <output>/report, and any additional outputs to <output>/saved."""
    report_fn = REPORTS[args.name]
    optional_kwargs = {"output": f"{args.output}/saved", "features": args.features}
    report_df = report_fn(
        spark,
        args.data,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if name in signature(report_fn).parameters
        },
    )
    with replacing(spark, f"{args.output}/report") as path:
        report_df.write.parquet(path)
    print(f"{args.output}/report")


@command("output")
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded output subfolders that can be deleted once existing readers have finished."""
    for path in VersionLog(spark, args.output).superseded():
        print(path)


@command("landing", "data", "output", *STREAMING_ARGUMENTS)
def stream_features(spark: SparkSession, args: Namespace) -> None:
    """Update the feature table incrementally as labs and vitals arrive."""
    tables = load_tables(spark, args.data, ["patient", "apache_result", "apache_vars"])
    keep_features_live(
        *_read_streams(spark, args, "labs", "vitals"), tables, args.output, args.every
    ).wait()


@command("landing", "output", *STREAMING_ARGUMENTS)
def stream_labs(spark: SparkSession, args: Namespace) -> None:
    """Track each stay's lab count and flags."""
    track_labs(*_read_streams(spark, args, "labs"), args.output, args.every).wait()


@command("landing", "output", *STREAMING_ARGUMENTS)
def stream_vitals(spark: SparkSession, args: Namespace) -> None:
    """Aggregate each stay's vital signs in six-hour windows."""
    summarize_vitals(
        *_read_streams(spark, args, "vitals"), args.output, args.every
    ).wait()


@command("landing", "features", "output", "models", *STREAMING_ARGUMENTS)
def stream_predictions(spark: SparkSession, args: Namespace) -> None:
    """Serve prediction requests as they arrive."""
    models = _load_models(args)
    features_df = features.open_features(spark, args.features)
    (requests_df,) = _read_streams(spark, args, "prediction_requests")
    serve_predictions(
        requests_df,
        features_df,
        models["predictor"],
        args.output,
        args.every,
        models.limits,
    ).wait()


@command("landing", "features", "output", *STREAMING_ARGUMENTS)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Monitor each model's daily accuracy."""
    features_df = features.open_features(spark, args.features)
    score_daily(
        *_read_streams(spark, args, "model_replies"),
        features_df,
        args.output,
        args.every,
    ).wait()


@command("landing", "output", *STREAMING_ARGUMENTS)
def stream_waits(spark: SparkSession, args: Namespace) -> None:
    """Record the latency from each request to its first reply."""
    match_replies(
        *_read_streams(spark, args, "prediction_requests", "model_replies"),
        args.output,
        args.every,
    ).wait()


@command("landing", "output", *STREAMING_ARGUMENTS)
def stream_payloads(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest record for each stay from another site's payloads."""
    take_in_payloads(
        *_read_streams(spark, args, "record_payloads"), args.output, args.every
    ).wait()


@command("landing", "output", "models", *STREAMING_ARGUMENTS)
def stream_meals(spark: SparkSession, args: Namespace) -> None:
    """Generate meal plans for case notes as they arrive."""
    models = _load_models(args)
    (notes_df,) = _read_streams(spark, args, "case_notes")
    serve_meal_plans(
        notes_df,
        models["assessor"],
        models["planner"],
        args.output,
        args.every,
        models.limits,
    ).wait()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. On missing or invalid input, print the error to stderr and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"wardline: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Intensive-care cohort analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subcommand.set_defaults(run=handler)
        for name in arguments:
            if name == "models":
                model_group = subcommand.add_mutually_exclusive_group(required=True)
                model_group.add_argument(
                    "--models",
                    type=Path,
                    help="TOML file that names a model for each role",
                )
                model_group.add_argument(
                    "--offline",
                    action="store_true",
                    help="dry run with the offline models",
                )
            else:
                subcommand.add_argument(name, **ARGUMENTS[name])
    return parser


def _load_models(args: Namespace) -> ModelChoice:
    return (
        OFFLINE_CONFIG if args.offline else parse_model_config(args.models.read_text())
    )


def _read_streams(
    spark: SparkSession, args: Namespace, *tables: str
) -> list[DataFrame]:
    return [
        read_stream(spark, f"{args.landing}/{table}", table, args.files_per_batch)
        for table in tables
    ]


def _log_failures(calls_by_stage: Mapping[str, DataFrame]) -> None:
    for stage, calls_df in calls_by_stage.items():
        log.info(
            "%s: %d of %d calls failed",
            stage,
            calls_df.dropna(subset="error").count(),
            calls_df.count(),
        )


def _print_json_lines(df: DataFrame) -> None:
    """Collect a small DataFrame and print one JSON object per line."""
    for (line,) in df.select(json_record(df.columns)).collect():
        print(line)
