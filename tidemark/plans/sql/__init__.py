"""Reference SQL for the jobs in ``tidemark.plans``.

Each ``<query>.sql`` file states, in plain SQL over the source tables (one
view per table, named after it), what the job of the same name returns.  The
tests run these statements with DuckDB over the same Parquet files and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for the job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
