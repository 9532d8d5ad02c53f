"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from foldwise.plans import vectors
from foldwise.plans.biopsies import classify, explore, lab, samples, trees
from foldwise.plans.biopsies import study as biopsy_study
from foldwise.plans.ratings import (
    baselines,
    factors,
    incremental,
    ingest,
    lists,
    profile,
    splits,
)
from foldwise.plans.ratings import study as rating_study
from foldwise.streaming import lab as lab_streams
from foldwise.streaming import ratings as rating_streams

_RATING_MODULES = (
    ingest,
    incremental,
    profile,
    splits,
    baselines,
    factors,
    lists,
    rating_study,
)
_SAMPLE_MODULES = (samples, explore, classify, trees, lab, biopsy_study, vectors)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all rating and sample jobs, keyed by name."""
    return discover_jobs(
        *_RATING_MODULES, *_SAMPLE_MODULES, rating_streams, lab_streams
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions with a ``spark`` parameter, excluding ``read_*``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and "spark" in inspect.signature(function).parameters
    }
