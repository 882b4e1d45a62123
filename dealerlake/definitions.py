"""Reference implementations of the jobs in plain DuckDB SQL.

Each ``.sql`` file is stored next to the Spark code that computes the same table, and the tests
compare their results. The SQL favours readability over speed. ``{{package/name}}`` references
another file's result, and the raw tables must be registered as views under their own names.
"""

import re
from importlib.resources import files


def build_duckdb_sql(name: str) -> str:
    """Return the SQL for ``package/name``, with referenced files inlined as subqueries."""
    template = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{build_duckdb_sql(match[1])})", template
    )
