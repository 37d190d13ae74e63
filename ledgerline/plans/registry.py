"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerline.plans import (
    audits,
    catalog,
    estimates,
    feed_jobs,
    history_jobs,
    revenue,
    snapshots,
    streams,
    time_travel,
    validation,
)

_MODULES = (
    history_jobs,
    snapshots,
    revenue,
    time_travel,
    validation,
    audits,
    feed_jobs,
    catalog,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
