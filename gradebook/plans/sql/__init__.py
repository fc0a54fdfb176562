"""Reference SQL, one file per job, stating each result over the raw tables
in plain SQL (DuckDB dialect). The tests run these beside the Spark jobs and
compare the rows."""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
