"""Run a DAG of model tasks defined in a TOML file. See ``case_review.toml`` for an example.

A task has a ``model``, its ``inputs`` (``text`` or other tasks), and optionally a ``kind`` (text,
image or speech), an ``instruction``, a ``mission`` and ``params``. Models and limits use the format
described in ``wardline.models.config``.
"""

import re
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, isnotnull, lit, when

from wardline.models.calls import Briefed
from wardline.models.config import ModelChoice, build_model_config
from wardline.operators.projection import union_by_name
from wardline.operators.saved_stages import run_checkpointed_stages
from wardline.operators.stages import TEXT, Stage
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.tables import read_table

CASE_REVIEW = Path(__file__).with_name("case_review.toml")

_MEDIA_TYPES = {"text": TEXT, "image": "image/png", "speech": "audio/mpeg"}


def parse_flow(toml_text: str) -> list[Stage]:
    """Parse the tasks into topologically sorted stages. Raise ``ValueError`` for a cycle or an invalid definition."""
    definition = tomllib.loads(toml_text)
    models = build_model_config(
        definition.get("models", {}), definition.get("limits", {})
    )
    try:
        stages = {
            name: _build_stage(name, models, **settings)
            for name, settings in definition.get("tasks", {}).items()
        }
    except TypeError as error:
        raise ValueError(f"A task has a wrong or missing setting: {error}") from None
    if not stages:
        raise ValueError("The flow has no tasks")
    text_sources = {
        "text",
        *(name for name, stage in stages.items() if stage.media_type == TEXT),
    }
    if (
        invalid_inputs := {
            source for stage in stages.values() for source in stage.sources
        }
        - text_sources
    ):
        raise ValueError(
            f"These inputs are neither the text nor a text task: {', '.join(sorted(invalid_inputs))}"
        )
    order = TopologicalSorter(
        {name: stage.sources for name, stage in stages.items()}
    ).static_order()
    return [stages[name] for name in order if name in stages]


def run_flow(
    df: DataFrame, definition: Path | str, output: str
) -> dict[str, DataFrame]:
    """Run the flow in the file ``definition`` on each ``id`` and ``text``, checkpointing every task to ``output``.

    A failed call skips only its downstream tasks. Reruns generate only the missing outputs.
    """
    return run_checkpointed_stages(
        df, "id", parse_flow(Path(definition).read_text(encoding="utf-8")), output
    )


def configured_flow_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    definition: Path | str = CASE_REVIEW,
) -> DataFrame:
    """Run the flow and return the status (``ok``, ``failed`` or ``skipped``) and output text per case note and task."""
    notes = read_table(spark, data_dir, "case_notes")
    status = (
        when(isnotnull("output"), "ok")
        .when(isnotnull("error"), "failed")
        .otherwise("skipped")
    )
    output_text = when(col("media_type") == TEXT, col("output").cast("string"))
    results_by_task = run_flow(
        notes, definition, output or new_scratch_folder(spark, "flow")
    )
    ids = notes.select("id")
    counts = ids.groupBy("id").count().filter("count > 1")
    duplicates = materialize(
        counts.select(
            explode(array_repeat("id", col("count").cast("int") - 1)).alias("id")
        )
    )
    return union_by_name(
        _expand_results_by_id(results, ids, duplicates).select(
            "id",
            lit(task).alias("task"),
            status.alias("status"),
            output_text.alias("output"),
        )
        for task, results in results_by_task.items()
    )


def _expand_results_by_id(
    results: DataFrame, ids: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Emulate a left join of ``ids`` to ``results``. ``duplicates`` holds each id's occurrences after the first.

    Outputs are large and compress well, so a direct join would give each Spark task far more data to sort
    than its shuffle size suggests. This approach shuffles only ids, as long as there are few duplicates.
    """
    unmatched = ids.join(results.select("id"), "id", "left_anti")
    matched = results.filter(isnotnull("id")).unionByName(
        results.join(duplicates, "id")
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _build_stage(
    name: str,
    models: ModelChoice,
    *,
    model: str,
    inputs: Sequence[str],
    kind: str = "text",
    **overrides,
) -> Stage:
    if not re.fullmatch("[a-z][a-z0-9_]*", name) or name in ("id", "text", "digest"):
        raise ValueError(
            f"{name!r} can't name a task: use lower-case letters, digits and '_', and not id, text or digest"
        )
    if kind not in _MEDIA_TYPES or not inputs:
        raise ValueError(
            f"Task {name} needs inputs, and one of the kinds {', '.join(_MEDIA_TYPES)}"
        )
    stage = Stage(
        name,
        models[model],
        tuple(inputs),
        media_type=_MEDIA_TYPES[kind],
        limits=models.limits,
    )
    return replace(stage, model=Briefed(stage.model, **overrides))
