"""Registry of all predefined jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wordcast.plans import (
    deliveries,
    estimates,
    exports,
    inspection,
    keyboard,
    learned,
    models,
    passages,
    reports,
    runs,
    streams,
    words,
)

MODULES = (
    runs,
    models,
    exports,
    deliveries,
    reports,
    words,
    passages,
    keyboard,
    streams,
    estimates,
    learned,
    inspection,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
