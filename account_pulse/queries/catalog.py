"""Catalog of reports and their DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from account_pulse.queries import (
    audits,
    contracts,
    dashboard,
    outcomes,
    quality,
    scores,
    signals,
    usage,
)

SQL_FOLDER = Path(__file__).with_name("sql")


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name."""
    modules = (scores, quality, dashboard, audits, contracts, usage, signals, outcomes)
    members = (member for module in modules for member in vars(module).values())
    return {
        member.__name__: member
        for member in members
        if getattr(member, "is_report", False)
    }


def load_report_sql(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Load ``<name>.sql``, a query over the input tables. ``$other`` inlines ``other.sql`` as a subquery."""
    paths = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    template = Template(paths[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery_name: f"(\n{load_report_sql(subquery_name, folders)})"
            for subquery_name in template.get_identifiers()
        }
    )
