"""Registry of predefined queries by name, built from the public functions of this package's query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    deliveries,
    forecasts,
    landing,
    master,
    operations,
    orders,
    sales,
    stock,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        landing,
        master,
        sales,
        deliveries,
        orders,
        stock,
        operations,
        forecasts,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
