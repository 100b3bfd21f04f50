"""Reference SQL (DuckDB dialect) stating the result of some queries exactly.

Each query's SQL lives beside the plans as ``sql/<query>.sql`` and reads the
landed tables as views named after them.  Only queries whose result does not
depend on JSON decoding details have one.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its DuckDB SQL."""
    folder = resources.files("tickflow.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
