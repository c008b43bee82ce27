"""Query entry points. Each is a function of ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Queries that write output also take ``out_dir``, which defaults to a new directory under the cluster's shared
checkpoint directory. Rerunning with the same ``out_dir`` resumes or updates the existing output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airloom.queries import cleaning, features, files, models, monitoring, streams


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (files, cleaning, features, models, monitoring, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
