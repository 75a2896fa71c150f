"""Model stages that apply a text, image or speech model to every row of a DataFrame."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    sha2,
    when,
)

from wardline.functions.columns import named
from wardline.functions.text import build_stage_prompt
from wardline.models.calls import Briefed, ModelCaller, CallLimits, Model
from wardline.models.identity import identity
from wardline.operators.projection import computed_once

TEXT = "text/plain"

# Rows per output batch returned to Spark. Small media batches limit the images a task holds in memory.
_TEXT_BATCH_ROWS = 1_024
_MEDIA_BATCH_ROWS = 64


@dataclass(frozen=True)
class Stage:
    """A per-row model call that reads the ``source`` column and writes the ``name`` column.

    The prompt is ``instruction``, a blank line and the source text. ``pre_process`` can transform
    that text before the call without modifying the source column. ``mission`` and ``params`` are
    passed to the model with the prompt. A non-text ``media_type`` produces binary output.

    Multiple sources are joined with blank lines. ``Briefed`` settings override the stage's.
    """

    name: str
    model: Model
    source: str | tuple[str, ...]
    instruction: str = ""
    mission: str = ""
    params: Mapping[str, object] = field(default_factory=dict)
    media_type: str = TEXT
    pre_process: Callable[[Column], Column] | None = None
    limits: CallLimits = CallLimits()

    def __post_init__(self):
        if isinstance(overrides := self.model, Briefed):
            for name, value in (
                vars(overrides) | {"params": {**self.params, **overrides.params}}
            ).items():
                if value is not None:
                    object.__setattr__(self, name, value)

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.source,) if isinstance(self.source, str) else self.source

    @property
    def settings(self) -> str:
        """The settings that determine a response, excluding the prompt, serialized as JSON."""
        settings = {
            "model": identity(self.model),
            "mission": self.mission,
            "params": dict(self.params),
        }
        return json.dumps(settings, sort_keys=True, default=str)

    @property
    def error(self) -> str:
        """The name of the error column for failed calls."""
        return f"{self.name}_error"

    def prompt(self) -> Column:
        """Build each row's prompt. Missing input gives a null prompt, which skips the model call."""
        text = reduce(
            lambda left, right: concat(left, lit("\n\n"), right), map(col, self.sources)
        )
        return build_stage_prompt(
            self.instruction, self.pre_process(text) if self.pre_process else text
        )

    def digest(self) -> Column:
        """Return the SHA-256 of the settings and each row's prompt. A saved response is valid only for the same digest."""
        return sha2(concat_ws("\n", lit(self.settings), self.prompt()), 256)


def apply_stage(rows: DataFrame, stage: Stage) -> DataFrame:
    """Add the stage's output and error columns. Only the prompt is sent from the JVM to Python.

    Every action on the result calls the model again, so materialize it before reuse.
    """
    return run_stages(rows, [stage])


def run_stages(rows: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Apply stages in order, in a single pass. Multiple stages can branch from the same source.

    If any stage limits the task count, rows are repartitioned once by the first column, which should be
    their id. Partitioning never depends on model output, which may change when a task is retried.
    """
    if num_partitions := min(
        (stage.limits.tasks for stage in stages if stage.limits.tasks), default=None
    ):
        rows = rows.repartition(num_partitions, named(rows.columns[0]))
    return reduce(_with_model_call, stages, rows)


def failed_stages(stages: Sequence[Stage]) -> Column:
    """Return the names of the stages that failed for each row, in stage order."""
    return array_compact(
        array(*(when(isnotnull(stage.error), stage.name) for stage in stages))
    )


def _with_model_call(rows: DataFrame, stage: Stage) -> DataFrame:
    # Spark can't plan a non-deterministic Python UDF whose argument contains lambda functions, which
    # a pre_process hook may introduce. In that case, evaluate the prompt as a separate column first.
    with_column = computed_once if stage.pre_process else DataFrame.withColumn
    result_df = with_column(rows, "_call", stage.prompt()).withColumn(
        "_call", _build_model_udf(stage)(col("_call"))
    )
    return result_df.withColumns(
        {stage.name: col("_call.output"), stage.error: col("_call.error")}
    ).drop("_call")


def _build_model_udf(stage: Stage) -> Callable[[Column], Column]:
    model = stage.model
    mission = stage.mission
    params = dict(stage.params)
    limits = stage.limits
    is_text = stage.media_type.startswith("text/")
    batch_size = max(_TEXT_BATCH_ROWS if is_text else _MEDIA_BATCH_ROWS, limits.threads)

    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caller = ModelCaller(
            lambda prompt: model(prompt, mission, params),
            str if is_text else bytes,
            limits,
        )
        arrow_type = pa.struct(
            {"output": pa.string() if is_text else pa.binary(), "error": pa.string()}
        )
        for prompts in batches:
            for start in range(0, len(prompts), batch_size):
                yield pa.array(
                    caller.call_all(prompts.slice(start, batch_size).to_pylist()),
                    arrow_type,
                )

    result_type = f"struct<output: {'string' if is_text else 'binary'}, error: string>"
    # Mark the UDF non-deterministic so the optimizer doesn't duplicate the call wherever its result is used.
    return arrow_udf(call_model, result_type).asNondeterministic()
