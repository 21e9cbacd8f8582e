"""Independent SQL statements of what several jobs return, for cross-checking.

Each ``<job>.sql`` file sits beside the module that implements the job and is
written for DuckDB over the stored tables registered as views under their own
names (``observations``, ``locations``, ``fetch_results``, ``manifests``,
``gazetteer``). Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["skyledger.operators", "skyledger.sources", "skyledger.sinks", "skyledger.plans", "skyledger.streaming"]


def all_expected_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def expected_sql(name: str) -> str | None:
    """The statement for one job, or None when it has none."""
    return all_expected_sql().get(name)
