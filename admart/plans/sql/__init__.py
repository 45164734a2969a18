"""Expected-result statements (DuckDB dialect): what each query returns.

The files here are independent statements of the query semantics in plain
SQL, used by the tests to check the Spark jobs row for row.  Base models are common table expressions that
every statement may refer to by name: ``stage_events_full``,
``stage_publishers``, ``dim_publishers``, ``stage_campaigns``,
``stage_ad_units`` and ``fact_daily_full``.  The raw tables are views named
``ad_events``, ``publishers``, ``campaigns`` and ``ad_units``.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

BASE_MODELS = [
    "stage_events_full",
    "stage_publishers",
    "dim_publishers",
    "stage_campaigns",
    "stage_ad_units",
    "fact_daily_full",
]


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """A complete statement for ``name``: the base models as CTEs, then its query."""
    ctes = ",\n".join(f"{b} AS (\n{_text(b)}\n)" for b in BASE_MODELS)
    body = f"SELECT * FROM {name}" if name in BASE_MODELS else _text(name)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
