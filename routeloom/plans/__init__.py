"""Built-in jobs that run on a data directory, grouped by subject.

Every job is a function ``job(spark, data_dir, **settings)`` that returns a DataFrame. It reads
tables from ``<data_dir>/<table>.parquet`` and never modifies them. Jobs that write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Most jobs have a ``.sql`` file of the same name in their package, with a reference query in plain
DuckDB SQL. The tests compare job results against these queries.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    modules = [
        import_module(f"{__name__}.{m.name}.jobs")
        for m in pkgutil.iter_modules(__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load all SQL statements by name, expanding each ``{{name}}`` reference into a subquery."""
    templates = {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
