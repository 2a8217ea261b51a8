"""Registry of the functions exposed as CLI commands."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

Function = TypeVar("Function", bound=Callable)

PACKAGES = ("cashweir.plans", "cashweir.jobs", "cashweir.streaming", "cashweir.models")

_commands: dict[str, Callable] = {}


def command(function: Function) -> Function:
    """Register a function taking ``(spark, ...)`` as a CLI command of the same name and return it unchanged."""
    _commands[function.__name__] = function
    return function


def discover_commands() -> dict[str, Callable]:
    """Import the command modules and return every function decorated with :func:`command`, keyed by name."""
    for package in map(import_module, PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_commands.items()))
