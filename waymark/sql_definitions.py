"""Reference DuckDB SQL that defines each query's expected result with default parameters.

The definitions favour readability over performance, and the tests compare each Spark query against its definition.
Each is stored in the ``sql`` folder next to the query. A ``-- uses: a, b`` line declares its dependencies.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a reference SQL definition."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Build a self-contained statement, with dependencies as CTEs, over views named after the source tables."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        header = re.search(r"^-- uses: (.+)$", _read_sql_file(cte_name), re.MULTILINE)
        dependencies[cte_name] = header[1].split(", ") if header else []
        pending += [
            dependency
            for dependency in dependencies[cte_name]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
