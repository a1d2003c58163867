"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lastleg import plans

Plan = Callable[..., DataFrame]


def get_plans_by_topic() -> dict[str, dict[str, Plan]]:
    """Return the public functions of each module in `lastleg.plans`, in definition order."""
    topics = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if not module_info.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            topics[module_info.name] = {
                name: value
                for name, value in vars(module).items()
                if inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            }
    return topics


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for topic in get_plans_by_topic().values()
        for name, plan in topic.items()
    }
