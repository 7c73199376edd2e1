"""Ready-made jobs for a question-and-answer forum's database.

Each job is a function of a session and the folder that holds the tables as `<name>.parquet`, and
returns a DataFrame. A job that writes does so in a new folder under the shared workspace and
returns what it reads back from there. `sql/` states the expected results in plain SQL for DuckDB.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job in this package, by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def load_expected_sql() -> dict[str, str]:
    """By job name, SQL over the same tables that gives the job's result, where SQL can state it."""
    files = (
        file
        for file in resources.files(__name__).joinpath("sql").iterdir()
        if file.is_file()
    )
    return {
        file.name.removesuffix(".sql"): _expand_includes(file.read_text())
        for file in files
    }


def _expand_includes(sql: str) -> str:
    """Replace each `-- include NAME` line with the common table expressions in `sql/shared`."""
    shared = resources.files(__name__).joinpath("sql", "shared")
    return "\n".join(
        (
            shared.joinpath(f"{line.split()[-1]}.sql").read_text().rstrip()
            if line.startswith("-- include ")
            else line
        )
        for line in sql.splitlines()
    )
