"""Tests for trained models using reference solutions, held-out stays and degenerate inputs."""

import csv
import io
import json

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows,
    get_data_dir,
    create_df,
    read_records,
    collect_sorted_rows,
    write_tables,
)
from wardline.operators.clustering import k_means
from wardline.operators.linear_model import load_model
from wardline.operators.replies import parse_responses, classify_response_format
from wardline.plans.learning import (
    ODDS_FEATURES,
    clinical_terms,
    length_of_stay_model,
    models_against_baselines,
    mortality_logistic_fit,
    mortality_risk_model,
    risk_key_factors,
)
from wardline.plans.prediction import prediction_prompts
from wardline.plans.scoring import reply_scoring
from wardline.plans.similarity import (
    EXAMPLE_FEATURES,
    EXAMPLES_HEADING,
    PROFILE_FEATURES,
    few_shot_prompts,
    similar_stay_examples,
    stay_clusters,
)
from wardline.schema import CLINICAL_TABLES, FEATURE_SCHEMA, OUTCOME_COLUMNS, STAY_ID
from wardline.session import default_settings
from wardline.sources.stored import StoredTable


def standardize(pdf: pd.DataFrame, columns) -> np.ndarray:
    values = pdf[list(columns)].astype(float)
    return ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()


def write_modified_outcomes(output_dir, data_dir, get_overrides):
    """Copy the clinical tables to ``output_dir``, updating each outcome row with ``get_overrides(row)``."""
    tables = {name: read_records(data_dir, name) for name in CLINICAL_TABLES}
    tables["apache_result"] = [
        row | get_overrides(row) for row in tables["apache_result"]
    ]
    return write_tables(
        output_dir,
        {
            name: [tuple(row.values()) for row in table]
            for name, table in tables.items()
        },
    )


def test_odds_ratios_match_newtons_method(spark, data_dir, features):
    labelled = features.dropna(subset="actualicumortality").toPandas()
    x = np.column_stack([standardize(labelled, ODDS_FEATURES), np.ones(len(labelled))])
    penalty, weights = np.diag([0.01] * 6 + [0]), np.zeros(7)
    for _ in range(30):
        risk = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (risk - labelled["expired"].to_numpy()) / len(x) + penalty @ weights
        )
        weights -= np.linalg.solve(
            (x.T * risk * (1 - risk)) @ x / len(x) + penalty, gradient
        )
    expected = [
        (term, float(np.exp(weight)), len(x))
        for term, weight in zip([*ODDS_FEATURES, "intercept"], weights)
    ]
    assert_rows(mortality_logistic_fit(spark, data_dir), expected, tolerance=1e-11)


def test_clinical_terms_cover_exactly_the_non_outcome_features(spark):
    assert set(clinical_terms()) == set(FEATURE_SCHEMA) - {STAY_ID, *OUTCOME_COLUMNS}


def test_risk_model_meets_auc_and_calibration_thresholds_on_test_set(spark):
    test = (
        mortality_risk_model(spark, get_data_dir("sf0.1"))
        .where("data_role = 'test'")
        .toPandas()
    )
    deaths = test["expired"].sum()
    survivors = (~test["expired"]).sum()
    auc = (test["risk"].rank()[test["expired"]].sum() - deaths * (deaths + 1) / 2) / (
        deaths * survivors
    )
    assert (
        len(test) > 1_000
        and auc >= 0.72
        and abs(test["risk"].mean() - test["expired"].mean()) <= 0.04
    )


def test_length_of_stay_model_beats_median_baseline_on_test_set(spark):
    stays = length_of_stay_model(spark, get_data_dir("sf0.1")).toPandas()
    train = stays[stays["data_role"] == "train"]
    test = stays[stays["data_role"] == "test"]
    baseline_error = (
        (test["actualiculos"] - train["actualiculos"].median()).abs().median()
    )
    assert (
        test["actualiculos"] - test["predicted_days"]
    ).abs().median() <= 0.85 * baseline_error
    assert stays["predicted_days"].between(0, 3_650).all()


@pytest.mark.parametrize("learn", [mortality_risk_model, length_of_stay_model])
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path, learn):
    def override_test_labels(row):
        return (
            {"actualicumortality": "EXPIRED", "actualiculos": 50.0}
            if (row[STAY_ID] or 1) % 5 == 0
            else {}
        )

    before_df, after_df = (
        learn(spark, path)
        for path in (
            data_dir,
            write_modified_outcomes(tmp_path, data_dir, override_test_labels),
        )
    )
    columns = [STAY_ID, before_df.columns[-1]]
    assert_rows(
        after_df.select(columns).dropna(),
        collect_sorted_rows(before_df.select(columns)),
        tolerance=0,
    )


def test_models_handle_constant_labels(spark, data_dir, tmp_path):
    input_dir = write_modified_outcomes(
        tmp_path,
        data_dir,
        lambda row: {"actualicumortality": "ALIVE", "actualiculos": 2.0},
    )
    assert mortality_logistic_fit(spark, input_dir).isEmpty()
    assert (
        mortality_risk_model(spark, input_dir).toPandas()["risk"].between(0, 0.05).all()
    )
    assert (
        length_of_stay_model(spark, input_dir)
        .toPandas()["predicted_days"]
        .between(1.99, 2.01)
        .all()
    )


def test_models_handle_fully_unlabelled_data(spark, data_dir, tmp_path):
    input_dir = write_modified_outcomes(
        tmp_path, data_dir, lambda row: {"actualicumortality": "", "actualiculos": 0.0}
    )
    assert_rows(
        mortality_risk_model(spark, input_dir).select("data_role", "risk").distinct(),
        [("unlabelled", 0.5)],
    )
    assert_rows(
        length_of_stay_model(spark, input_dir).select("predicted_days").distinct(),
        [(None,)],
    )


def test_models_train_on_single_stay_without_measurements(spark, tmp_path):
    tables = {
        "patient": [(1, None, None, None, None)],
        "apache_result": [(1, 1, "EXPIRED", 3.0)],
    }
    input_dir = write_tables(tmp_path, tables)
    assert 0.5 < mortality_risk_model(spark, input_dir).first().risk <= 1
    assert length_of_stay_model(
        spark, input_dir
    ).first().predicted_days == pytest.approx(3.0, abs=0.01)


def test_key_factors_match_top_contributions_of_saved_model(
    spark, data_dir, features, tmp_path
):
    factors_df = risk_key_factors(spark, data_dir, str(tmp_path))
    assert_rows(
        parse_responses(factors_df.select(STAY_ID, "reply"))
        .select(classify_response_format())
        .distinct(),
        [("ok",)],
    )

    contributions = load_model(spark, clinical_terms(), str(tmp_path)).contributions
    stays = features.withColumns(contributions).toPandas().set_index(STAY_ID)
    train = stays[(stays.index % 5 != 0) & stays["actualicumortality"].notna()]
    effects = stays[list(contributions)] - train[list(contributions)].mean()
    for stay_id, risk, prediction, factors, reply in collect_sorted_rows(factors_df):
        aligned_effects = effects.loc[stay_id] * (1 if risk > 0.5 else -1)
        assert aligned_effects[factors].tolist() == pytest.approx(
            aligned_effects.nlargest(3).tolist(), abs=1e-5
        )
        assert json.loads(reply) == {
            "patient_id": stay_id,
            "prediction": prediction,
            "key_factors": factors,
        }


def test_clustering_converges_deterministically_with_sequential_ids(
    spark, data_dir, features, tmp_path
):
    clustered_df = stay_clusters(spark, data_dir, str(tmp_path))
    stays = features.join(clustered_df, STAY_ID).orderBy(STAY_ID).toPandas()
    points = standardize(stays, PROFILE_FEATURES)
    cluster_ids = stays["cluster_id"].to_numpy()
    assert (
        list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4, 5]
        and len(stays) == features.count()
    )
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert stays["distance"].tolist() == pytest.approx(
        distances[np.arange(len(cluster_ids)), cluster_ids - 1].tolist()
    )
    assert (stays["distance"] <= distances.min(axis=1) + 0.01).mean() >= 0.99
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert_rows(
        stored_df,
        [
            (n + 1, int((cluster_ids == n + 1).sum()), *centroids[n].tolist())
            for n in range(5)
        ],
    )
    with default_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_rows(stay_clusters(spark, data_dir), collect_sorted_rows(clustered_df))


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_k_means_creates_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    x_coords = [0.0] * 500 * bool(distinct) + [0.0, 1e-3, 2e-3, 1.0, 1e3][:distinct]
    points_df = create_df(
        spark,
        "id bigint, point array<double>",
        [(n, [x, 0.0]) for n, x in enumerate(x_coords)],
    )
    assignments_df, _ = k_means(points_df, "id", 5)
    assert_rows(
        assignments_df.select("cluster_id", "distance").distinct(),
        [(n + 1, 0.0) for n in range(distinct)],
    )


def test_examples_are_nearest_neighbors_with_complete_features(
    spark, data_dir, features
):
    stays = features.dropna(subset=EXAMPLE_FEATURES).toPandas()
    points = standardize(stays, EXAMPLE_FEATURES)
    ids = stays[STAY_ID].tolist()
    labels = stays["expired"].tolist()
    expected = []
    for query_id, point in zip(ids, points):
        distances = np.linalg.norm(points - point, axis=1).round(11).tolist()
        neighbors = sorted(
            row for row in zip(distances, ids, labels) if row[1] != query_id
        )
        expected += [
            (query_id, rank, id_, distance, label)
            for rank, (distance, id_, label) in enumerate(neighbors[:5], start=1)
        ]
    assert_rows(similar_stay_examples(spark, data_dir), expected)


def test_few_shot_prompts_include_five_nearest_labelled_stays(
    spark, data_dir, features
):
    stays = features.toPandas()
    points = standardize(stays, EXAMPLE_FEATURES)
    ids = stays[STAY_ID].tolist()
    labelled = stays.dropna(subset=["actualicumortality", *EXAMPLE_FEATURES])
    outcomes = dict(
        zip(labelled[STAY_ID], np.where(labelled["expired"], "EXPIRED", "SURVIVED"))
    )
    expected_examples = {}
    for query_id, point in zip(ids, points):
        neighbors = sorted(zip(np.linalg.norm(points - point, axis=1).round(11), ids))
        expected_examples[query_id] = [
            (str(id_), outcomes[id_])
            for _, id_ in neighbors
            if id_ in outcomes and id_ != query_id
        ][:5]

    base_prompts = dict(
        collect_sorted_rows(
            prediction_prompts(spark, data_dir).select(STAY_ID, "prompt")
        )
    )
    prompts = collect_sorted_rows(few_shot_prompts(spark, data_dir))
    assert len(prompts) == len(base_prompts) > len(labelled) > 5
    for stay_id, count, prompt in prompts:
        question, _, examples_csv = prompt.partition(f"\n{EXAMPLES_HEADING}")
        examples = [
            (row[STAY_ID], row["outcome"])
            for row in csv.DictReader(io.StringIO(examples_csv, newline=""))
        ]
        assert (question, examples, count) == (
            base_prompts[stay_id],
            expected_examples[stay_id],
            len(examples),
        )


def test_models_and_baselines_are_evaluated_on_same_replies(spark, data_dir):
    test_df = mortality_risk_model(spark, data_dir).where("data_role = 'test'")
    replies = reply_scoring(spark, data_dir).join(test_df, STAY_ID).toPandas()
    replies = replies.assign(
        by_risk=(replies["risk"] > 0.5) == replies["expired"],
        by_hope=~replies["expired"],
    )
    expected = [
        (
            model,
            group[STAY_ID].nunique(),
            len(group),
            *group[["correct", "by_risk", "by_hope"]].mean().tolist(),
        )
        for model, group in replies.groupby("model")
    ]
    assert_rows(models_against_baselines(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [similar_stay_examples, stay_clusters, risk_key_factors]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_large_lab_count_is_not_clipped(spark):
    counts_df = spark.range(1).selectExpr("24323 AS lab_count")
    assert_rows(
        counts_df.select(clinical_terms()["lab_count"][0]), [(np.log(24_324).item(),)]
    )


def test_k_means_raises_on_non_convergence(spark):
    points_df = spark.range(200).selectExpr(
        "id", "array(sin(id), cos(3 * id)) AS point"
    )
    with pytest.raises(RuntimeError, match="settled"):
        k_means(points_df, "id", 5, starts=2, iterations=1)
