"""DuckDB SQL equivalents of the queries, for cross-checking results on small datasets.

Each SQL file is named after its query and stored in the adjacent ``sql`` folder. It references
snapshot tables by name. An ``-- include <package>/<name>`` directive inlines another SQL file.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"-- include (\w+)/(\w+)$", re.MULTILINE)


def has_portable_sql(query: Callable) -> bool:
    return _get_query_file(query).is_file()


def load_portable_sql(query: Callable) -> str:
    """Return the SQL for a function from a ``queries`` module, with includes expanded."""
    return _expand_includes(_get_query_file(query))


def _get_query_file(query: Callable) -> Traversable:
    return _file(query.__module__.split(".")[-2], query.__name__)


def _file(package: str, name: str) -> Traversable:
    return resources.files(f"salesmart.{package}").joinpath("sql", f"{name}.sql")


def _expand_includes(file: Traversable) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_file(*match.groups())), file.read_text("utf-8")
    )
