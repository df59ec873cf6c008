"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.estimates import queries as estimates
from wardcast.plans.features import queries as features
from wardcast.plans.ingest import queries as ingest
from wardcast.plans.maintenance import queries as maintenance
from wardcast.plans.modelling import queries as modelling
from wardcast.plans.monitoring import queries as monitoring
from wardcast.plans.outcomes import queries as outcomes
from wardcast.plans.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    features,
    ingest,
    quality,
    outcomes,
    monitoring,
    estimates,
    maintenance,
    modelling,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
