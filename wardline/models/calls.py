"""Concurrent model calls from a single Spark task, with rate limiting and retries."""

import random
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

Model = Callable[[str, str, Mapping[str, object]], str | bytes]
CallResult = tuple[str | bytes | None, str | None]


class ModelBusyError(Exception):
    """A retryable failure. Any exception with a ``retry_after`` attribute is also treated as retryable."""

    def __init__(self, message: str, retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


@dataclass(frozen=True)
class Briefed:
    """A model with user-supplied prompts and parameters that override the job's defaults."""

    model: Model
    instruction: str | None = None
    mission: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)

    def __call__(
        self, prompt: str, mission: str, params: Mapping[str, object]
    ) -> str | bytes:
        return self.model(prompt, mission, params)


@dataclass(frozen=True)
class CallLimits:
    """Concurrency, rate limit and retry settings for a stage's model calls.

    Rows are repartitioned across ``tasks`` tasks, or keep their partitioning if it is unset. Each
    task has up to ``threads`` calls in flight and an equal share of ``calls_per_second``. Retryable
    calls get up to ``attempts`` tries, with jittered exponential backoff starting at ``backoff_seconds``.
    """

    tasks: int | None = None
    threads: int = 1
    calls_per_second: float | None = None
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self):
        if self.calls_per_second and not self.tasks:
            raise ValueError(
                "A rate limit is shared among tasks, so it needs their number"
            )
        if min(self.threads, self.attempts) < 1:
            raise ValueError("A stage needs at least one thread and one attempt")


class ModelCaller:
    """Executes one task's model calls. Failures are recorded per row and do not affect other rows."""

    def __init__(
        self,
        call_fn: Callable[[str], str | bytes],
        expected_type: type,
        limits: CallLimits,
    ):
        self._call = call_fn
        self._expected = expected_type
        self._limits = limits
        self._spacing = (
            limits.tasks / limits.calls_per_second if limits.calls_per_second else 0.0
        )
        self._next_slot = time.monotonic() + random.uniform(0, self._spacing)
        self._lock = threading.Lock()

    def call_all(self, prompts: Sequence[str | None]) -> list[CallResult]:
        """Return ``(output, error)`` for each prompt, in input order. Null prompts skip the model call."""
        if self._limits.threads == 1:
            return [self._outcome(prompt) for prompt in prompts]
        with ThreadPoolExecutor(self._limits.threads) as pool:
            return list(pool.map(self._outcome, prompts))

    def _outcome(self, prompt: str | None) -> CallResult:
        if prompt is None:
            return None, None
        attempt = 1
        while True:
            try:
                return self._paced_call(prompt), None
            except Exception as error:
                if attempt == self._limits.attempts or not hasattr(
                    error, "retry_after"
                ):
                    return (
                        None,
                        f"{type(error).__name__}: {error}".encode(
                            errors="replace"
                        ).decode(),
                    )
                backoff = (
                    self._limits.backoff_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
                time.sleep(max(backoff, error.retry_after or 0))
                attempt += 1

    def _paced_call(self, prompt: str) -> bytes:
        if self._spacing:
            with self._lock:
                slot = max(self._next_slot, time.monotonic())
                self._next_slot = slot + self._spacing
            time.sleep(max(slot - time.monotonic(), 0))
        output = self._call(prompt)
        if not isinstance(output, self._expected):
            raise TypeError(
                f"expected {self._expected.__name__} from the model, got {type(output).__name__}"
            )
        # Encode here so that invalid Unicode fails only this row rather than the whole task.
        return output.encode() if isinstance(output, str) else output
