"""Checkpoint and cache model stage outputs so that later runs avoid repeating costly calls."""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, sha2

from wardline.operators.joins import lookup_join
from wardline.operators.stages import Stage, apply_stage
from wardline.sources.scratch import materialize
from wardline.sources.stored import StoredTable
from wardline.sources.versions import register_run


def run_checkpointed_stages(
    inputs: DataFrame, key: str, stages: Sequence[Stage], checkpoint_dir: str
) -> dict[str, DataFrame]:
    """Run stages in order, checkpointing each to ``checkpoint_dir/<name>`` before the next reads it.

    ``key`` must be unique in ``inputs``. A stage runs only for keys that have an input and no saved
    output for the same prompt, model, mission and parameters. A rerun therefore resumes the job,
    retries failures and recomputes changed rows. Returns each stage's valid outputs and this run's
    failures, with columns ``key``, ``digest``, ``output``, ``media_type``, ``error`` and the ``run`` that
    made the call. Stale outputs and errors from earlier runs remain in the stage's table.
    """
    run_id = register_run(inputs.sparkSession, checkpoint_dir)
    succeeded = isnull("error")
    stage_results: dict[str, DataFrame] = {}

    def resolve_source(source: str) -> DataFrame:
        if source in stage_results:
            return (
                stage_results[source]
                .filter(succeeded)
                .select(key, col("output").alias(source))
            )
        return inputs.select(key, source).filter(isnotnull(source))

    for stage in stages:
        table = StoredTable(inputs.sparkSession, f"{checkpoint_dir}/{stage.name}")
        stage_inputs = reduce(
            lambda left, right: left.join(right, key),
            map(resolve_source, dict.fromkeys(stage.sources)),
        )
        pending = stage_inputs = stage_inputs.withColumn("digest", stage.digest())
        if has_checkpoint := table.exists():
            pending = stage_inputs.join(
                table.read().filter(succeeded), [key, "digest"], "left_anti"
            )
        new_results = apply_stage(pending, stage).select(
            key,
            "digest",
            col(stage.name).alias("output"),
            lit(stage.media_type).alias("media_type"),
            col(stage.error).alias("error"),
            lit(run_id).alias("run"),
        )
        table.write(new_results.filter(isnotnull("output") | ~succeeded))
        saved_results = table.read().filter(succeeded | (col("run") == run_id))
        if has_checkpoint:
            saved_results = saved_results.join(
                materialize(stage_inputs.select(key, "digest")),
                [key, "digest"],
                "left_semi",
            )
        stage_results[stage.name] = saved_results
    return stage_results


def run_cached_stage(
    inputs: DataFrame, key: str, stage: Stage, model_name: str, cache_dir: str
) -> DataFrame:
    """Run a stage with one call per distinct prompt, caching the responses in ``cache_dir``.

    The cache key is ``call_id``, the SHA-256 of the model name, mission, parameters and prompt.
    Returns each input's ``key``, ``call_id``, output and error, plus ``first_<key>``, the minimum
    key with the same ``call_id``.
    """
    settings = json.dumps(
        [model_name, stage.mission, dict(stage.params)], sort_keys=True
    )
    prompts = inputs.select(key, stage.prompt().alias("prompt"))
    call_id = sha2(concat(lit(settings), "prompt"), 256).alias("call_id")

    distinct_prompts = (
        prompts.dropna(subset="prompt")
        .groupBy("prompt")
        .agg(F.min(key).alias(f"first_{key}"))
    )
    distinct_calls = materialize(distinct_prompts.select("*", call_id))
    raw_prompt_stage = replace(stage, source="prompt", instruction="", pre_process=None)
    results = run_checkpointed_stages(
        distinct_calls, "call_id", [raw_prompt_stage], cache_dir
    )[stage.name]
    responses = results.select(
        "call_id", col("output").alias(stage.name), col("error").alias(stage.error)
    )
    input_call_ids = materialize(prompts.select(key, call_id))
    return lookup_join(
        input_call_ids,
        distinct_calls.drop("prompt").join(responses, "call_id"),
        ["call_id"],
    )
