"""Registry of the queries that run against a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "ingestion",
    "plans",
    "warehouse",
    "publishing",
    "quality",
    "history",
    "analytics",
    "streaming",
    "identity",
    "learning",
)


def queries(*topics: str) -> dict[str, Callable[..., DataFrame]]:
    """Discover the `(spark, data_dir)` functions in each topic's `queries` module.

    Defaults to all topics.
    """
    modules = [
        import_module(f"gridtally.{topic}.queries") for topic in topics or TOPICS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_options(
    query: Callable[..., DataFrame], settings: Iterable[str]
) -> dict[str, object]:
    """Parse strings such as "lookback_days=10" into typed keyword arguments for a query."""
    parameters = inspect.signature(query).parameters.values()
    option_types = {
        p.name: p.annotation for p in parameters if p.kind is p.KEYWORD_ONLY
    }
    options = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in option_types:
            raise ValueError(
                f"{query.__name__} has no option {name}, only {sorted(option_types)}"
            )
        options[name] = _OPTION_PARSERS[option_types[name].removesuffix(" | None")](
            text
        )
    return options


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_PARSERS = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": _moment,
}
