"""Reference implementations of the queries in plain DuckDB SQL.

The files in ``sql/`` define the expected results under the default settings and are not optimized.
The tests compare every query with its reference definition. A definition may refer to input tables
and other definitions by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

from dockclock.config import DEFAULT_SETTINGS, Period

DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__package__).joinpath("sql").iterdir()
    if file.name.endswith(".sql")
}


def get_definition(name: str) -> str:
    """Return the named definition as a standalone SQL statement over the input tables."""
    return build_standalone_sql(DEFINITIONS[name])


def build_standalone_sql(sql: str, **overrides: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs, applying any definition overrides."""
    definitions = DEFINITIONS | overrides

    def find_dependencies(query: str) -> list[str]:
        return sorted(
            definitions.keys() & set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", query))
        )

    dependencies, pending = {}, find_dependencies(sql)
    while pending:
        name = pending.pop()
        dependencies[name] = find_dependencies(definitions[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    if not dependencies:
        return sql
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{definitions[name]}\n)" for name in cte_order)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _for_each_month(sql: str) -> str:
    """Build a UNION ALL of the statement over every history month, tagged with ``period_start``."""

    def build_month_sql(month: Period) -> str:
        first_day = month.first_day
        last_day = month.last_day
        bounds = (
            f"TIMESTAMP '{first_day}' AS first_day, TIMESTAMP '{last_day}' AS last_day"
        )
        tagged_sql = f"SELECT DATE '{month.first_day}' AS period_start, * FROM ({sql})"
        return build_standalone_sql(tagged_sql, reporting_period=f"SELECT {bounds}")

    months = DEFAULT_SETTINGS.history.months()
    return "\nUNION ALL\n".join(f"({build_month_sql(month)})" for month in months)


DEFINITIONS["backfill_facts"] = _for_each_month(
    "SELECT tenant, path, map_name, frequency, turnaround_hours, load_end FROM build_facts"
)
DEFINITIONS["report_stored_facts"] = _for_each_month("SELECT * FROM report_figures")
