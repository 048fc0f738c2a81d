"""Reference DuckDB SQL defining each query's expected result, not optimized for scale.

Each query has a SQL file in its package. All timestamps are timezone-naive UTC. A file declares
its dependencies in a `-- uses:` directive and may also reference their transitive dependencies.
The name `<query>_over_<events>` evaluates a query against `<events>` instead of the stored events.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _files() -> dict[str, Traversable]:
    subdirs = [entry for entry in files(__package__).iterdir() if entry.is_dir()]
    paths = [
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {file.name.removesuffix(".sql"): file for file in paths}


def list_sql_query_names() -> set[str]:
    """Return the names of all queries that have a SQL file."""
    return set(_files())


def _build_statement(ctes: dict[str, str], name: str) -> str:
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {cte_definitions}\nSELECT * FROM {name}\n"


def _resolve_ctes(name: str) -> dict[str, str]:
    """Map CTE names to SQL for a query and its dependencies, in dependency order."""
    if name not in list_sql_query_names():
        base_query, event_source = name.split("_over_")
        rebased = _resolve_ctes(base_query) | {
            "stored_events": f"SELECT * FROM {event_source}\n"
        }
        return _resolve_ctes(event_source) | {
            name: _build_statement(rebased, base_query)
        }
    sql = _files()[name].read_text(encoding="utf-8")
    ctes = {}
    for directive in USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}


def expected_sql(name: str) -> str:
    """Build a query's self-contained reference SQL over views named after the input tables."""
    return _build_statement(_resolve_ctes(name), name)
