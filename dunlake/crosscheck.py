"""Reference SQL queries for validating job results against a second engine.

Each job's query is a `.sql` file next to its code, in the DuckDB dialect. The queries target small datasets and
favor obvious correctness over scalability. They read each extract as a table of the same name.
"""

from __future__ import annotations

from importlib.resources import files


def with_shared_views(statement: str) -> str:
    """Prepend the views in `shared_views.sql` to make a statement self-contained."""
    return f"{read_sql('shared_views')}SELECT * FROM (\n{statement})"


def load_statement(name: str) -> str:
    """Load a self-contained statement by its package-relative name, e.g. `reports/debts/debt_balances`."""
    return with_shared_views(read_sql(name))


def read_sql(name: str) -> str:
    """Read a `.sql` file by its package-relative name."""
    return files("dunlake").joinpath(f"{name}.sql").read_text(encoding="utf-8")
