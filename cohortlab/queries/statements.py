"""Reference DuckDB SQL that defines each query's expected result for the tests.

``sql/<name>.sql`` may reference other statements as tables, and declares these dependencies in a
``-- uses:`` line. The statements favour clear correctness over performance.
"""

import graphlib
import re
from importlib import resources


def _get_sql_path(name: str):
    return resources.files(__package__) / "sql" / f"{name}.sql"


def has_statement(name: str) -> bool:
    return _get_sql_path(name).is_file()


def load_statement(name: str) -> str:
    """Return the named statement as a single query over the raw tables, with its dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _get_sql_path(current).read_text(encoding="utf-8")
        uses_match = re.search(r"^-- uses: (.*)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        )
    ordered_names = graphlib.TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
