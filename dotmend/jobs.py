"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dotmend.plans import (
    batches,
    changes,
    learning,
    live,
    queue,
    repair,
    reporting,
    search,
    transfer,
)
from dotmend.streaming import monitors
from dotmend.streaming import queue as queue_streams
from dotmend.streaming import repair as repair_streams

_MODULES = (
    repair,
    batches,
    queue,
    search,
    changes,
    live,
    transfer,
    reporting,
    learning,
    repair_streams,
    queue_streams,
    monitors,
)

# A job is a public function of one of these modules whose first parameters are (spark, source).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
