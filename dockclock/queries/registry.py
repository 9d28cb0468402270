"""Registry mapping query names to their functions."""

from __future__ import annotations

import inspect

from dockclock.queries import flow, models, quality, reports, runs, stages

QUERIES = {
    name: query
    for module in (runs, reports, stages, quality, flow, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
