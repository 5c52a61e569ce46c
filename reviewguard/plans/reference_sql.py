"""DuckDB SQL stating what each job returns, used by the tests as an
independent reference.

Each ``<name>.sql`` file beside the job modules holds a final SELECT over the
shared relations of ``staging_reference.sql`` (and, for text jobs,
``text_reference.sql``); ``reference_sql(name)`` puts them together.
"""

from __future__ import annotations

import os
from functools import cache

_HERE = os.path.dirname(os.path.abspath(__file__))
_SHARED = ("staging_reference", "text_reference")


@cache
def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(
        f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f[:-4] not in _SHARED
    )


def with_shared(body: str) -> str:
    """``body`` (a final SELECT, optionally led by ', name AS (...)' CTEs) after the shared relations."""
    shared = [_read(s) for s in _SHARED if os.path.exists(os.path.join(_HERE, f"{s}.sql"))]
    return "WITH " + ",\n".join(shared) + "\n" + body


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    return with_shared(_read(name))
