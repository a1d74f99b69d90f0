"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` reads the tables as views named ``runs``, ``evaluations``,
``latest_experiments``, ``ticket_evaluations`` and ``target_dates``, with the default parameters
of ``runledger.config``. The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
