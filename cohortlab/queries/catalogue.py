"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab.queries import (
    cohort,
    evaluation,
    features,
    genes,
    incremental,
    networks,
    prediction,
    text_files,
)

_MODULES = (
    text_files,
    cohort,
    genes,
    features,
    prediction,
    evaluation,
    networks,
    incremental,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
