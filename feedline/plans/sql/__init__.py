"""Reference SQL for the reports whose result plain SQL can state exactly.

Each ``<name>.sql`` file computes what the Spark job of the same name
returns, written independently in DuckDB's dialect over the feed's tables
registered as views under their own names. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text for ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Every report with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
