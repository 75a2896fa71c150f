"""TOML configuration that maps each role in a job to a model::

    [limits]
    tasks = 8
    threads = 4
    calls_per_second = 20

    [assessor]
    format = "chat"
    url = "https://models.example/v1/chat/completions"
    model = "some-model"
    key_variable = "ASSESSOR_KEY"

    [planner]
    callable = "my_package.models:planner"
    instruction = "Plan a week of meals."
    mission = "You are a dietitian who cooks on a budget."
    params = { max_tokens = 4000 }

Any role may override ``instruction``, ``mission`` and ``params``. Omitted settings use the job's defaults.
"""

import pkgutil
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass

from wardline.models import offline
from wardline.models.calls import Briefed, CallLimits, Model
from wardline.models.hosted import MODEL_CLASSES


@dataclass(frozen=True)
class ModelChoice:
    """Models keyed by role, and the call limits applied to each stage."""

    models: Mapping[str, Model]
    limits: CallLimits = CallLimits()

    def __getitem__(self, role: str) -> Model:
        if role not in self.models:
            raise ValueError(f"This job needs a model for the role [{role}]")
        return self.models[role]


OFFLINE_CONFIG = ModelChoice(
    {
        "predictor": offline.MORTALITY_RULE_MODEL,
        **dict.fromkeys(("assessor", "planner", "writer", "describer"), offline.TEXT),
        "painter": offline.IMAGE_MODEL,
        "speaker": offline.SPEECH,
    }
)


def parse_model_config(toml_text: str) -> ModelChoice:
    """Parse a TOML model configuration. Omitted roles have no default model."""
    sections = tomllib.loads(toml_text)
    return build_model_config(sections, sections.pop("limits", {}))


def build_model_config(roles: Mapping[str, Mapping], limits: Mapping) -> ModelChoice:
    """Build a ``ModelChoice`` from already parsed settings. See ``parse_model_config``."""
    try:
        return ModelChoice(
            {
                role: _build_model_with_overrides(role, **settings)
                for role, settings in roles.items()
            },
            CallLimits(**limits),
        )
    except TypeError as error:
        raise ValueError(
            f"The model configuration has a wrong or missing setting: {error}"
        ) from None


def _build_model_with_overrides(role: str, **settings) -> Model:
    overrides = {
        name: settings.pop(name)
        for name in ("instruction", "mission", "params")
        if name in settings
    }
    return (
        Briefed(_build_model(role, **settings), **overrides)
        if overrides
        else _build_model(role, **settings)
    )


def _build_model(role: str, **settings) -> Model:
    if "callable" in settings:
        return pkgutil.resolve_name(settings["callable"])
    if settings.get("format") not in MODEL_CLASSES:
        raise ValueError(
            f"[{role}] needs a callable, or one of the formats {', '.join(MODEL_CLASSES)}"
        )
    return MODEL_CLASSES[settings.pop("format")](**settings)
