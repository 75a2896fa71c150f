"""Tests for model stages on DataFrames: call counts, call arguments and persisted outputs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, isnull, length, lit, pandas_udf, upper

from tests.support import (
    RecordingModel,
    assert_rows,
    create_df,
    plan_of,
    collect_sorted_rows,
    write_tables,
)
from wardline.models import offline
from wardline.models.calls import CallLimits
from wardline.operators.saved_stages import run_cached_stage
from wardline.operators.stages import Stage, apply_stage, run_stages
from wardline.plans.blog import BlogModels, run_blog_media
from wardline.plans.flows import configured_flow_run, parse_flow, run_flow
from wardline.plans.nutrition import assessment_stage, plan_meals, run_nutrition_plans
from wardline.session import default_settings
from wardline.sources.stored import StoredTable

FAILING_MODEL = replace(offline.TEXT, max_prompt_length=0)


@pytest.fixture
def texts(spark):
    return create_df(
        spark,
        "case_notes",
        [(1, "a b"), (2, "a b"), (3, ""), (4, None), (5, "x" * 9_000)],
    )


def test_model_is_called_once_per_row_when_output_is_reused(texts, tmp_path):
    writer = RecordingModel(offline.TEXT, tmp_path / "calls")
    result_df = run_stages(texts, BlogModels(writer=writer).stages()).where(
        length("blog") > 0
    )
    assert (
        len(
            collect_sorted_rows(
                result_df.select("blog", upper("blog"), "blog_error", "image", "audio")
            )
        )
        == 3
    )
    assert len(writer.calls()) == 4


@pytest.mark.parametrize("in_python", [False, True])
def test_pre_process_hook_changes_prompt_but_not_source_column(texts, in_python):
    hook = pandas_udf(lambda text: text.str.upper(), "string") if in_python else upper
    stage = Stage(
        "echo", lambda prompt, mission, params: prompt, "text", "Say:", pre_process=hook
    )
    assert_rows(
        apply_stage(texts.where("id = 1"), stage), [(1, "a b", "Say:\n\nA B", None)]
    )


def test_outputs_align_with_input_rows_across_batches_tasks_and_threads(spark):
    df = spark.range(500).withColumn("text", col("id").cast("string"))
    stage = Stage(
        "audio",
        offline.SPEECH,
        "text",
        media_type="audio/mpeg",
        limits=CallLimits(tasks=3, threads=4),
    )
    assert_rows(
        apply_stage(df, stage).select("id", "audio"),
        [(n, str(n).encode()) for n in range(500)],
    )


def test_each_chained_stage_uses_its_own_model_and_records_errors(texts, tmp_path):
    assessor = RecordingModel(offline.TEXT, tmp_path / "assessor")
    planner = RecordingModel(FAILING_MODEL, tmp_path / "planner")
    plans_df = run_nutrition_plans(texts, assessor, planner, str(tmp_path / "out"))
    assert_rows(
        plans_df.selectExpr(
            "id",
            "failed_stage",
            "isnotnull(assessment)",
            "coalesce(assessment_error, meal_plan_error) LIKE '%limit%'",
        ),
        [
            *((id_, "meal_plan", True, True) for id_ in (1, 2, 3)),
            (4, None, False, None),
            (5, "assessment", False, True),
        ],
    )
    assert (len(assessor.calls()), len(planner.calls())) == (4, 3)
    assert assessor.calls()[0]["mission"] != planner.calls()[0]["mission"]


def test_media_job_resumes_after_outage_without_repeating_successful_calls(
    spark, texts, tmp_path
):
    offline_models = [offline.TEXT, offline.TEXT, offline.IMAGE_MODEL, offline.SPEECH]
    recorders = [
        RecordingModel(model, tmp_path / f"calls-{index}")
        for index, model in enumerate(offline_models)
    ]
    models = BlogModels(*recorders, voice="low")
    output_path = str(tmp_path / "out")

    run_blog_media(texts, replace(models, describer=FAILING_MODEL), output_path)
    resumed_outputs = run_blog_media(texts, models, output_path)

    assert [len(model.calls()) for model in recorders] == [3 + 2, 3, 3, 3]
    assert [model.calls()[0]["params"] for model in recorders] == [
        {"max_tokens": 2_000},
        {"max_tokens": 200},
        {"size": "1024x1024", "quality": "standard"},
        {"voice": "low"},
    ]
    baseline_df = run_stages(texts, BlogModels().stages()).dropna(subset="blog")
    for stage, run in zip(models.stages(), [1, 2, 2, 1]):
        saved_df = (
            resumed_outputs[stage.name]
            .where(isnull("error"))
            .select("id", "output", "media_type", "run")
        )
        assert_rows(
            saved_df,
            collect_sorted_rows(
                baseline_df.select("id", stage.name, lit(stage.media_type), lit(run))
            ),
        )
    assert (
        StoredTable(spark, f"{output_path}/description")
        .read()
        .where("run = 1 AND error IS NOT NULL")
        .count()
        == 3
    )


def test_cache_is_keyed_by_prompt_model_and_parameters(texts, tmp_path):
    model = RecordingModel(offline.TEXT, tmp_path / "calls")
    stage = assessment_stage(model)

    def count_new_calls(stage, model_name):
        calls_before = len(model.calls())
        assert (
            run_cached_stage(
                texts.where("id < 5"), "id", stage, model_name, str(tmp_path / "cache")
            ).count()
            == 4
        )
        return len(model.calls()) - calls_before

    assert count_new_calls(stage, "first") == 2
    assert count_new_calls(stage, "first") == 0
    assert count_new_calls(stage, "second") == 2
    assert count_new_calls(replace(stage, params={"max_tokens": 5}), "first") == 2


def test_rows_are_repartitioned_by_key_once_before_first_model_call(spark):
    limits = CallLimits(tasks=3)
    notes_df = spark.range(9).withColumn("text", lit("soup"))
    plan = plan_of(plan_meals(notes_df, offline.TEXT, offline.TEXT, limits))
    assert (
        plan.count("Exchange") == 1
        and "EvalPython" not in plan[plan.index("Exchange hashpartitioning(id") :]
    )


FLOW_TOML = """
models = { echo.callable = "wardline.models.offline:ECHO", voice.callable = "wardline.models.offline:SPEECH" }
tasks.spoken = { model = "voice", kind = "speech", inputs = ["draft", "text"] }
tasks.draft = { model = "echo", inputs = ["text"], mission = "%s" }
"""


def test_changed_task_reruns_with_downstream_tasks(spark, tmp_path):
    notes_df = create_df(spark, "case_notes", [(1, "soup"), (2, None)])
    flow_path = tmp_path / "flow.toml"
    for mission, run in [("Cook", 1), ("Cook", 1), ("Critic", 3)]:
        flow_path.write_text(FLOW_TOML % mission)
        outputs = run_flow(notes_df, flow_path, str(tmp_path / "out"))
        assert_rows(
            outputs["spoken"].select("id", "output", "run"),
            [(1, f"{mission}||soup\n\nsoup".encode(), run)],
        )


@pytest.mark.parametrize(
    "change",
    [
        ('["text"]', '["draft"]'),
        ('["text"]', '["note"]'),
        ('["text"]', '["spoken"]'),
        ("mission", "misson"),
    ],
)
def test_parse_flow_rejects_cycles_and_unknown_names(change):
    with pytest.raises(ValueError):
        parse_flow(FLOW_TOML.replace(*change))


def test_flow_reports_every_note_without_outer_joining_outputs(spark, tmp_path):
    notes = [(1, "a"), (2, None), (3, "x" * 9_000), (4, "b"), (4, "b"), (None, "c")]
    tables_dir = write_tables(tmp_path / "tables", {"case_notes": notes})
    report_df = configured_flow_run(spark, tables_dir, str(tmp_path / "flow"))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "LeftOuter" not in plan_of(report_df)
    assert_rows(
        report_df.where("task = 'assess'").select("id", "status"),
        [(1, "ok"), (2, "skipped"), (3, "failed"), *[(4, "ok")] * 4, (None, "skipped")],
    )
