"""Job registry: public functions that take ``(spark, data_dir)``, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from duewatch import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> dict[str, Job]:
    module_infos = walk_packages(package.__path__, f"{package.__name__}.")
    return {
        name: function
        for module in (import_module(info.name) for info in module_infos)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs(plans) | _discover_jobs(streaming)
