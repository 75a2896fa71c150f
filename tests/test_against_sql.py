"""Check that every query expressible in SQL returns the same columns, types and rows as its DuckDB reference."""

import re

import pytest

from tests.support import assert_matches_sql, plan_of
from wardline.plans import (
    audits,
    audits_sql,
    blog,
    blog_sql,
    cohorts,
    cohorts_sql,
    estimates,
    estimates_sql,
    features,
    features_sql,
    filtering,
    filtering_sql,
    flows,
    flows_sql,
    measurements,
    measurements_sql,
    nutrition,
    nutrition_sql,
    payloads,
    payloads_sql,
    prediction,
    prediction_sql,
    replies,
    replies_sql,
    scoring,
    scoring_sql,
    timed_features,
    timed_features_sql,
    trust,
    trust_sql,
)
from wardline.recipes import (
    model_calls,
    model_calls_sql,
    screens,
    screens_sql,
    tables,
    tables_sql,
    texts,
    texts_sql,
)

REFERENCE_QUERIES = {
    audits.all_stay_ids: audits_sql.ALL_STAY_IDS,
    audits.implausible_features: audits_sql.IMPLAUSIBLE_FEATURES,
    audits.input_key_audit: audits_sql.INPUT_KEY_AUDIT,
    audits.result_conflicts: audits_sql.RESULT_CONFLICTS,
    audits.result_keep_any: audits_sql.ONE_RESULT_PER_STAY,
    blog.blog_media_fanout: blog_sql.BLOG_MEDIA,
    cohorts.balanced_cohort_sample: cohorts_sql.BALANCED_COHORT_SAMPLE,
    cohorts.cohort_extract: cohorts_sql.COHORT_EXTRACT_COUNTS,
    cohorts.cohort_lookup: cohorts_sql.COHORT_LOOKUP,
    cohorts.cohort_manifest: cohorts_sql.COHORT_MANIFEST,
    cohorts.first_stay_ids: cohorts_sql.FIRST_STAY_IDS,
    estimates.approx_stays_per_lab: estimates_sql.STAYS_PER_LAB,
    estimates.heavy_stays: estimates_sql.HEAVY_STAYS,
    features.feature_head: features_sql.FEATURE_HEAD,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.leak_free_json_export: features_sql.LEAK_FREE_RECORDS,
    features.published_schema: features_sql.PUBLISHED_SCHEMA,
    filtering.filter_chain_cohort: filtering_sql.STUDY_COHORT,
    flows.configured_flow_run: flows_sql.CASE_REVIEW,
    measurements.critical_lab_rows: measurements_sql.CRITICAL_LAB_ROWS,
    measurements.critical_lab_values: measurements_sql.CRITICAL_LAB_VALUES,
    measurements.early_morning_draws: measurements_sql.EARLY_MORNING_DRAWS,
    measurements.mortality_by_lab_flag: measurements_sql.MORTALITY_BY_LAB_FLAG,
    measurements.vitals_stats_rounded: measurements_sql.VITALS_STATS_ROUNDED,
    model_calls.assess_notes: model_calls_sql.ASSESSMENTS,
    model_calls.assess_then_plan: model_calls_sql.ASSESSMENTS_AND_PLANS,
    model_calls.assess_without_client_line: model_calls_sql.ASSESSMENTS_WITHOUT_CLIENT,
    model_calls.blog_with_branches: model_calls_sql.BLOG_BRANCHES,
    model_calls.illustrate_briefs: model_calls_sql.ILLUSTRATIONS,
    model_calls.model_report_card: model_calls_sql.SCORE_SUMMARY,
    model_calls.predict_every_stay: model_calls_sql.STAY_PREDICTIONS,
    model_calls.read_briefs_aloud: model_calls_sql.SPOKEN_BRIEFS,
    model_calls.saved_nutrition_outputs: model_calls_sql.NUTRITION_OUTPUTS,
    model_calls.score_reply_log: model_calls_sql.SCORED_RESPONSE_LOG,
    nutrition.assessment_reply_cache: nutrition_sql.SHARED_ASSESSMENTS,
    nutrition.case_note_fields: nutrition_sql.CASE_NOTE_FIELDS,
    nutrition.nutrition_plan_chain: nutrition_sql.NUTRITION_PLANS,
    payloads.payload_outcome_label: payloads_sql.PAYLOAD_OUTCOME_LABEL,
    payloads.payload_records: payloads_sql.PAYLOAD_RECORDS,
    payloads.payload_triage: payloads_sql.PAYLOAD_CLASSIFICATION,
    prediction.mortality_prediction_run: prediction_sql.SCORED_REQUESTS,
    prediction.payload_prediction_run: prediction_sql.SCORED_PAYLOADS,
    replies.key_factor_ranking: replies_sql.KEY_FACTOR_RANKING,
    replies.model_agreement: replies_sql.MODEL_AGREEMENT,
    replies.model_majority_vote: replies_sql.MODEL_MAJORITY_VOTE,
    replies.replay_retries: replies_sql.REPLAYED_RETRIES,
    replies.reply_defect_audit: replies_sql.RESPONSE_FORMAT_AUDIT,
    replies.reply_fields: replies_sql.RESPONSE_FIELDS,
    replies.unanswered_requests: replies_sql.UNANSWERED_REQUESTS,
    scoring.accuracy_by_subgroup: scoring_sql.ACCURACY_BY_SUBGROUP,
    scoring.model_accuracy: scoring_sql.MODEL_ACCURACY,
    scoring.reply_scoring: scoring_sql.RESPONSE_SCORING,
    scoring.score_confusion: scoring_sql.SCORE_CONFUSION,
    screens.by_outcome_answer: screens_sql.DEATHS,
    screens.deaths_in_any_wording: screens_sql.DEATHS_BY_REGEX,
    screens.from_mean_age: screens_sql.AT_OR_ABOVE_MEAN_AGE,
    screens.heights_in_other_units: screens_sql.HEIGHTS_IN_OTHER_UNITS,
    screens.lactate_tests: screens_sql.LACTATE_TESTS,
    screens.long_stays: screens_sql.LONG_STAYS,
    screens.not_plainly_alive: screens_sql.NOT_MARKED_ALIVE,
    screens.oldest_patients: screens_sql.OLDEST_PATIENTS,
    screens.over_bed_limit: screens_sql.OVER_BED_WEIGHT_LIMIT,
    screens.pegged_heart_rates: screens_sql.SATURATED_HEART_RATES,
    screens.round_ages: screens_sql.ROUND_AGES,
    screens.women: screens_sql.FEMALE_PATIENTS,
    screens.youngest_patients: screens_sql.YOUNGEST_PATIENTS,
    tables.admissions: tables_sql.ADMISSIONS,
    tables.admissions_csv: tables_sql.ADMISSIONS,
    tables.blinded_admissions: tables_sql.BLINDED_ADMISSIONS,
    tables.charted_signs: tables_sql.SELECTED_VITALS,
    tables.critical_lab_flags: tables_sql.CRITICAL_LAB_FLAGS,
    tables.first_patients: tables_sql.FIRST_PATIENTS,
    tables.first_requested_stays: tables_sql.FIRST_REQUESTED_STAYS,
    tables.first_results: tables_sql.FIRST_RESULTS,
    tables.flagged_results: tables_sql.FLAGGED_RESULTS,
    tables.lab_columns: tables_sql.LAB_COLUMNS,
    tables.labs_per_id: tables_sql.LABS_PER_ID,
    tables.labs_per_patient: tables_sql.LABS_PER_PATIENT,
    tables.monitored_stays: tables_sql.MONITORED_STAYS,
    tables.numeric_vitals: tables_sql.NUMERIC_VITALS,
    tables.published_admissions: tables_sql.ADMISSIONS,
    tables.request_truth: tables_sql.REQUEST_LABELS,
    tables.stay_labels: tables_sql.STAY_LABELS,
    tables.table_sizes: tables_sql.TABLE_SIZES,
    tables.temperature_report: tables_sql.TEMPERATURE_REPORT,
    tables.unique_requests: tables_sql.UNIQUE_REQUESTS,
    tables.vitals_shape: tables_sql.VITALS_SHAPE,
    tables.vitals_stats: tables_sql.VITALS_STATS,
    texts.demographics_csv: texts_sql.DEMOGRAPHICS_CSV,
    texts.demographics_json: texts_sql.DEMOGRAPHICS_JSON,
    texts.empty_responses: texts_sql.EMPTY_RESPONSES,
    texts.note_previews: texts_sql.NOTE_PREVIEWS,
    texts.reply_objects: texts_sql.RESPONSE_OBJECTS,
    texts.reply_predictions: texts_sql.RESPONSE_PREDICTIONS,
    texts.reply_reasons: texts_sql.RESPONSE_REASONS,
    texts.returned_stays: texts_sql.RETURNED_STAYS,
    texts.title_prompts: texts_sql.TITLE_PROMPTS,
    timed_features.first_day_features: timed_features_sql.FIRST_DAY_FEATURES,
    timed_features.point_in_time_features: timed_features_sql.POINT_IN_TIME_FEATURES,
    trust.key_factor_fact_check: trust_sql.CHECKED_CLAIMS,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_cartesian_product(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result_df)
    )
    assert_matches_sql(result_df, REFERENCE_QUERIES[query], data_dir)
