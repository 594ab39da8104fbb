"""Reference SQL for queries whose result plain SQL can state.

Each ``<name>.sql`` file beside a module states, in portable SQL over views
named like the tables, what the DataFrame operator of the same name returns.
The test suite runs these statements in DuckDB over the same Parquet tables
and compares the results with the Spark operators.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["runledger.operators", "runledger.plans", "runledger.sources"]


def available() -> dict[str, str]:
    """All reference statements, by query name."""
    found: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def statement(name: str) -> str:
    return available()[name]
