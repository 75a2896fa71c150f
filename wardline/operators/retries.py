"""Asking a model again wherever its reply holds no usable prediction."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wardline.operators.dedup import keep_last
from wardline.operators.projection import union_by_name
from wardline.operators.ranking import top_per_group
from wardline.operators.replies import is_valid_prediction, parse_responses
from wardline.operators.stages import Stage, apply_stage
from wardline.schema import UNKNOWN
from wardline.sources.scratch import materialize

log = logging.getLogger(__name__)

# Takes the open questions and the number of the attempt, and returns them with a `reply` column.
# A question that it leaves out can't be asked again.
AttemptFn = Callable[[DataFrame, int], DataFrame]

MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class RetryResult:
    """The last answer to each question, and how many answers were unusable after each attempt."""

    answers: DataFrame
    unresolved: list[int]


def retry_until_valid(
    questions: DataFrame,
    keys: Sequence[str],
    ask: AttemptFn,
    max_attempts: int = MAX_ATTEMPTS,
) -> RetryResult:
    """Ask every question, then only those still unresolved, and add ``predicted`` and ``attempts``.

    Each attempt's answers are written down before the next starts, so none is asked for twice.
    """
    pending, attempts, unresolved = questions, [], []
    for attempt in range(1, max_attempts + 1):
        replies = ask(pending, attempt)
        answers = parse_responses(replies).select(
            *(name for name in replies.columns if name != "reply"),
            when(is_valid_prediction(), col("predicted"))
            .otherwise(UNKNOWN)
            .alias("predicted"),
            lit(attempt).alias("attempts"),
        )
        attempts.append(materialize(answers))
        pending = attempts[-1].filter(~is_valid_prediction()).select(*questions.columns)
        unresolved.append(pending.count())
        log.info("Attempt %d left %d questions unresolved", attempt, unresolved[-1])
        if not unresolved[-1]:
            break
    return RetryResult(
        keep_last(union_by_name(attempts), keys, ["attempts"]), unresolved
    )


def make_model_attempt(stage: Stage) -> AttemptFn:
    """Put each question to the model of ``stage``."""
    return lambda pending, _: apply_stage(pending, stage).withColumnRenamed(
        stage.name, "reply"
    )


def get_earliest_responses(
    replies: DataFrame, keys: Sequence[str], max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """The earliest distinct logged replies to each question, numbered by ``position``."""
    distinct = replies.select(*keys, "replied_at", "reply_id", "reply").distinct()
    return materialize(
        top_per_group(distinct, keys, ["replied_at", "reply_id"], max_attempts)
    )


def make_replay_attempt(numbered: DataFrame, keys: Sequence[str]) -> AttemptFn:
    """Answer the nth attempt at a question with the nth of its ``first_replies``."""
    return lambda pending, attempt: pending.join(
        numbered.filter(col("position") == attempt).drop("position"), list(keys)
    )
