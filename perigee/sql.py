"""Reference SQL kept beside the jobs it describes.

Modules define top-level constants named ``<JOB>_SQL`` holding DuckDB SQL
over the landing tables registered as views; each states what the job of
that name returns.  Tests run both and compare.
"""

from __future__ import annotations

import importlib

_MODULES = (
    "perigee.operators.staging_sql",
    "perigee.operators.marts_sql",
    "perigee.sources.ledger_sql",
)


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    found: dict[str, str] = {}
    for name in _MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return dict(sorted(found.items()))
