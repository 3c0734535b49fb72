"""Registry of built-in jobs, exposed as attributes of this module.

A job is a public function in `plans` or `streaming` whose positional arguments are `(spark, source_dir)`
and that returns a DataFrame. Jobs are discovered automatically and exposed here and on the command line.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from martwright import plans, streaming


def _discover_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(function).args == [
                    "spark",
                    "source_dir",
                ]:
                    if function.__annotations__.get("return") == "DataFrame":
                        yield name, function


_JOBS = dict(sorted(_discover_jobs()))
__all__ = list(_JOBS)


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in _JOBS:
        raise AttributeError(f"there is no job {name!r}")
    return _JOBS[name]
