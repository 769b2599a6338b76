"""Catalog of built-in analyses, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loyalens.plans import (
    deliveries,
    evaluation,
    experiments,
    explanation,
    features,
    kpis,
    monitoring,
    preparation,
    quality,
    scoring,
    streams,
    training,
)

Analysis = Callable[[SparkSession, str], DataFrame]

ANALYSIS_MODULES = (
    features,
    quality,
    deliveries,
    kpis,
    experiments,
    preparation,
    training,
    scoring,
    evaluation,
    explanation,
    monitoring,
    streams,
)


def discover_analyses() -> dict[str, Analysis]:
    """Return the public functions defined in ``ANALYSIS_MODULES``, keyed by name."""
    return {
        name: function
        for module in ANALYSIS_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
