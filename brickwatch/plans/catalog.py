"""Catalog of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from brickwatch.plans import (
    builder_reports,
    dashboard_pages,
    data_checks,
    delay_models,
    deliveries,
    documents,
    ingestion,
    market_reports,
    marts,
    reports,
    streams,
)

_JOB_MODULES = (
    ingestion,
    documents,
    deliveries,
    streams,
    marts,
    data_checks,
    builder_reports,
    market_reports,
    reports,
    dashboard_pages,
    delay_models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
