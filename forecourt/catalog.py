"""Registry of queries that can be run by name on a directory of raw Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.addresses import queries as addresses
from forecourt.identity import queries as identity
from forecourt.incremental import queries as incremental
from forecourt.models import queries as models
from forecourt.plans import queries as plans
from forecourt.plans import steps
from forecourt.quality import queries as quality
from forecourt.reports import queries as reports
from forecourt.sketches import queries as sketches

_MODULES = (
    plans,
    addresses,
    incremental,
    quality,
    reports,
    identity,
    sketches,
    models,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
