"""Job discovery. A job is a public function whose first parameters are ``(spark, location)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fitsync import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(name, member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "location"]
