"""Model fingerprinting, so that one model's cached responses are never reused for another."""

import hashlib
import re
from collections.abc import Mapping, Set
from functools import partial
from types import CodeType, FunctionType, MethodType, ModuleType

from wardline.models.calls import Model


def identity(model: Model) -> str:
    """Return the model's ``identity`` attribute, falling back to its name plus a hash of its code and settings.

    Models with mutable state should define ``identity`` to keep their fingerprint stable.
    """
    if hasattr(model, "identity"):
        return model.identity
    name = getattr(model, "__qualname__", type(model).__qualname__)
    return f"{name}-{hashlib.sha256(_stable_repr(model, ()).encode()).hexdigest()[:16]}"


def _stable_repr(value: object, ancestor_ids: tuple[int, ...]) -> str:
    """Return a ``repr`` that is stable across processes, recursing into functions and objects."""
    if id(value) in ancestor_ids:
        return "..."
    components = _get_components(value)
    if components is None:
        return re.sub(r" at 0x[0-9a-f]+>", ">", repr(value))
    component_reprs = [
        _stable_repr(component, (*ancestor_ids, id(value))) for component in components
    ]
    if isinstance(value, Set | Mapping):
        component_reprs.sort()
    return f"{type(value).__qualname__}({', '.join(component_reprs)})"


def _get_components(value: object) -> list | None:
    match value:
        case type() | ModuleType():
            return [value.__name__]
        case object(identity=str(explicit_identity)):
            return [explicit_identity]
        case Mapping():
            return list(value.items())
        case list() | tuple() | Set():
            return list(value)
        case partial():
            return [value.func, value.args, value.keywords]
        case MethodType():
            return [value.__func__, value.__self__]
        case FunctionType():
            closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
            return [
                value.__module__,
                value.__qualname__,
                value.__code__,
                value.__defaults__,
                closure_values,
            ]
        case CodeType():
            return [value.co_code, value.co_consts, value.co_names]
    return [vars(value)] if getattr(value, "__dict__", None) else None
