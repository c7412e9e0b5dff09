"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hubbub.plans import (
    audits,
    broadcasting,
    counting,
    language,
    layers,
    learning,
    live,
    people,
    serving,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    serving,
    counting,
    upkeep,
    audits,
    broadcasting,
    language,
    people,
    live,
    learning,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
