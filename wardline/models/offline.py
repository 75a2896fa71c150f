"""Offline stub models for dry-running a job without network access or API costs.

They are pure functions of their prompt. They exercise the data path, not model quality.
"""

import csv
import hashlib
import io
import json
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from wardline.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from wardline.schema import EXPIRED, STAY_ID, SURVIVED

_WORD_RE = re.compile(r"[^ \t\r\n]+")
_INTEGER_RE = re.compile(INTEGER_PATTERN)
_NUMBER_RE = re.compile(NUMBER_PATTERN)


@dataclass(frozen=True)
class OfflineModel:
    """Returns ``answer(prompt)`` and, like a real model, rejects prompts that exceed the length limit."""

    answer: Callable[[str], str | bytes]
    max_prompt_length: int | None = None

    def __call__(
        self, prompt: str, mission: str, params: Mapping[str, object]
    ) -> str | bytes:
        if self.max_prompt_length is not None and len(prompt) > self.max_prompt_length:
            raise ValueError(
                f"the prompt has {len(prompt)} characters; the limit is {self.max_prompt_length}"
            )
        return self.answer(prompt)


def _reverse_words(prompt: str) -> str:
    return " ".join(reversed(_WORD_RE.findall(prompt)))


def _hash_prompt(prompt: str) -> bytes:
    return hashlib.sha256(prompt.encode()).digest()


def _meets_threshold(value: str | None, threshold: float) -> bool:
    return (
        bool(value and _NUMBER_RE.fullmatch(value))
        and threshold <= float(value) < math.inf
    )


@dataclass(frozen=True)
class RuleBasedMortalityModel:
    """Parses the CSV record after the instruction and predicts mortality from three risk factors.

    Predicts death if at least ``min_checks`` factors (default 2) are present. If ``needs_age`` is set,
    records with a missing age are rejected.
    """

    needs_age: bool = False

    def __call__(self, prompt: str, mission: str, params: Mapping[str, object]) -> str:
        _, _, csv_text = prompt.partition("\n\n")
        csv.field_size_limit(max(csv.field_size_limit(), len(csv_text)))
        reader = csv.reader(io.StringIO(csv_text, newline=""))
        record = dict(zip(next(reader, []), next(reader, [])))
        if self.needs_age and not record.get("age"):
            raise ValueError("the record has no age")
        risk_flags = {
            "age": _meets_threshold(record.get("age"), 75),
            "has_lactate": record.get("has_lactate", "").lower() == "true",
            "heartrate_max": _meets_threshold(record.get("heartrate_max"), 130),
        }
        factors = [name for name, present in risk_flags.items() if present]
        stay_id = record.get(STAY_ID, "")
        return json.dumps(
            {
                "patient_id": int(stay_id) if _INTEGER_RE.fullmatch(stay_id) else None,
                "prediction": (
                    EXPIRED if len(factors) >= params.get("min_checks", 2) else SURVIVED
                ),
                "key_factors": factors,
            }
        )


class EchoModel(OfflineModel):
    """Echoes the system prompt, token limit and prompt that a real model would receive."""

    def __call__(self, prompt: str, mission: str, params: Mapping[str, object]) -> str:
        return f"{mission}|{params.get('max_tokens', '')}|{super().__call__(prompt, mission, params)}"


TEXT = OfflineModel(_reverse_words, max_prompt_length=8_000)
IMAGE_MODEL = OfflineModel(_hash_prompt, max_prompt_length=4_000)
SPEECH = OfflineModel(str.encode, max_prompt_length=8_000)
ECHO = EchoModel(str, max_prompt_length=8_000)
MORTALITY_RULE_MODEL = RuleBasedMortalityModel()
