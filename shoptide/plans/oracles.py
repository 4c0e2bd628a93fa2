"""Oracle SQL for the jobs: DuckDB queries over the raw tables stating what
each job returns.

Each ``sql/<job>.sql`` file states what one job returns, over views named
after the input tables (``app_log``, ``db_changes``, ``db_snapshot``,
``table_rules``, ``base_dic``, ``search_words``).  ``warehouse_layers.sql``
holds the shared parsing layers, and a file may use another job's result as
``<job>_rows`` (files named ``layer_*`` are such shared steps, not jobs);
:func:`expected_sql` assembles one self-contained statement.
The test suite runs these statements and compares them with the jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

LAYERS = "warehouse_layers"
_REF = re.compile(r"\b([a-z][a-z0-9_]*)_rows\b")


def _read(name: str) -> str:
    text = resources.files("shoptide.plans").joinpath(f"sql/{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@cache
def available() -> tuple[str, ...]:
    files = resources.files("shoptide.plans").joinpath("sql").iterdir()
    names = sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
    return tuple(n for n in names if n != LAYERS)


def _deps(name: str, seen: list[str]) -> None:
    for dep in _REF.findall(_read(name)):
        if dep in available() and dep not in seen and dep != name:
            _deps(dep, seen)
            seen.append(dep)


def expected_sql(name: str) -> str:
    """One DuckDB statement computing job ``name`` from the raw tables."""
    deps: list[str] = []
    _deps(name, deps)
    ctes = [_read(LAYERS)] + [f"{d}_rows AS (SELECT * FROM ({_read(d)}))" for d in deps]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({_read(name)}) AS result"


def oracle_queries() -> dict[str, str]:
    """Oracle SQL per job name."""
    return {name: expected_sql(name) for name in available() if not name.startswith("layer_")}
