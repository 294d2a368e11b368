"""Reference SQL of the batch jobs, as plain SQL over the raw tables.

Each job's SQL file under `sql/` holds only its final SELECT; `layers.sql` defines the shared
layers (decoded readings, clean readings, windows, state) as common table expressions. The
statements are written for an embedded SQL engine with JSON functions (DuckDB dialect) and
serve as an independent statement of what each job returns, for tests.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("millwatch.plans").joinpath("sql", name).read_text(encoding="utf-8")


def layers() -> str:
    """The shared layers alone, to put before another SELECT."""
    return "WITH " + _read("layers.sql").strip()


def layered_sql(name: str) -> str:
    """The full statement of one job: the shared layers, then its final SELECT."""
    body = _read(f"{name}.sql").strip()
    # A file that starts with a comma adds its own layers before its final SELECT.
    sep = "" if body.startswith(",") else "\n"
    return layers() + sep + body + "\n"


def available() -> list[str]:
    files = resources.files("millwatch.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "layers.sql")
