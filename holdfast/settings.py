"""Load settings files into dataclasses, and serialise settings with secrets omitted."""

from __future__ import annotations

import dataclasses
import inspect
import json
import os
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any, TypeVar

T = TypeVar("T")


def secret_field(**kwargs: Any) -> Any:
    """Declare a dataclass field that is excluded from ``repr`` and ``public_settings``."""
    return dataclasses.field(repr=False, **kwargs)


def public_settings(settings: Any) -> Any:
    """Convert settings to plain values, omitting secret fields so the result is safe to log or store."""
    if dataclasses.is_dataclass(settings):
        public_names = (
            field.name for field in dataclasses.fields(settings) if field.repr
        )
        return {name: public_settings(getattr(settings, name)) for name in public_names}
    if isinstance(settings, Mapping):
        return {name: public_settings(item) for name, item in settings.items()}
    if isinstance(settings, (list, tuple)):
        return [public_settings(item) for item in settings]
    return settings


def validate_setting_names(
    values: Mapping[str, Any],
    context: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> None:
    """Reject missing and unknown settings, so that a typo never silently changes what a job does."""
    if unknown := sorted(set(values) - {*required, *optional}):
        raise ValueError(f"unsupported settings for {context}: {unknown}")
    if missing := [name for name in required if name not in values]:
        raise ValueError(f"missing settings for {context}: {missing}")


def build_settings(settings_cls: type[T], values: Mapping[str, Any]) -> T:
    """Validate the setting names and instantiate the settings dataclass."""
    params = inspect.signature(settings_cls).parameters
    required = [name for name, param in params.items() if param.default is param.empty]
    validate_setting_names(values, settings_cls.__name__, required, list(params))
    return settings_cls(**values)


def read_settings(path: str) -> dict[str, Any]:
    """Read a JSON or YAML file, expanding ``${NAME}`` environment variables in string values."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return _expand_env_vars(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; a .json file works without it"
        ) from error
    return _expand_env_vars(yaml.safe_load(text))


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_expand_env_vars(item) for item in value]
    return re.sub(r"\$\{(\w+)\}", _variable, value) if isinstance(value, str) else value


def _variable(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(
            f"the settings use the environment variable {match[1]}, which is not set"
        )
    return os.environ[match[1]]
