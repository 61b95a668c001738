"""The catalogue of jobs: every public ``job(spark, tables_dir)`` of the plans and streaming modules."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import churnkit.plans
import churnkit.streaming

_PACKAGES = (churnkit.plans, churnkit.streaming)
# Modules of shared inputs rather than jobs.
_SKIP_MODULES = {"churnkit.plans.common"}
# Tables that jobs share and that are no result by themselves.
_SHARED = {"model_input"}


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to function, found by signature in the plans and streaming modules."""
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for package in _PACKAGES:
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            if module.__name__ in _SKIP_MODULES:
                continue
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("_") or name in _SHARED or fn.__module__ != module.__name__:
                    continue
                sig = inspect.signature(fn)
                returns_table = sig.return_annotation in ("DataFrame", DataFrame)
                if list(sig.parameters) == ["spark", "tables_dir"] and returns_table:
                    jobs[name] = fn
    return dict(sorted(jobs.items()))
