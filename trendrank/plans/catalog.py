"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendrank.plans import (
    estimates,
    files,
    items,
    late_data,
    rankings,
    stages,
    streams,
    topics,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        files,
        topics,
        stages,
        rankings,
        items,
        late_data,
        streams,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
