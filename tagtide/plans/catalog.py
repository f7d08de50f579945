"""Plan discovery and metadata."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagtide import plans


@dataclass(frozen=True)
class Plan:
    """A predefined query with its module name (``topic``) and optional equivalent SQL."""

    name: str
    topic: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the plan function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def discover_plans() -> list[Plan]:
    """Return a plan for each public ``(spark, data_dir)`` function in this package, in source order."""
    discovered = []
    for module_info in pkgutil.iter_modules(plans.__path__):
        members = vars(importlib.import_module(f"{plans.__name__}.{module_info.name}"))
        for name, member in members.items():
            is_plan = inspect.isfunction(member) and list(
                inspect.signature(member).parameters
            ) == ["spark", "data_dir"]
            if (
                is_plan
                and member.__module__ == members["__name__"]
                and not name.startswith("_")
            ):
                discovered.append(
                    Plan(
                        name,
                        module_info.name,
                        member,
                        members.get(f"{name.upper()}_SQL"),
                    )
                )
    return discovered
