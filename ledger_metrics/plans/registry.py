"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledger_metrics.plans import (
    customers,
    finance,
    forecasting,
    loading,
    maintenance,
    payments,
    publishing,
    quality,
    revenue,
    streams,
)

_JOB_MODULES = (
    loading,
    publishing,
    maintenance,
    quality,
    revenue,
    customers,
    finance,
    payments,
    forecasting,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: value
        for module in _JOB_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
