"""The named queries: functions of a session and a folder of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "lines",
    "country",
    "traffic",
    "hosts",
    "audience",
    "content",
    "visits",
    "navigation",
    "estimates",
    "models",
    "plans",
)


def get_named_queries(*topics: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the topics' ``queries`` modules; by default of all topics."""
    modules = [import_module(f"hitmill.{topic}.queries") for topic in topics or TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
