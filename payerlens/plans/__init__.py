"""Jobs over the payer tables: reports, the semantic model, quality measures, rule audits, loads and search.

Some jobs have a DuckDB statement beside them (``<job>.sql``) that states the
same result in SQL over views named after the tables; the test suite runs both
and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement stored beside the job ``name``, or None when it has none.

    Statements live in ``<name>.sql`` files, or as upper-case constants of the
    ``*_sql`` modules when they share fragments.
    """
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if path.is_file():
        return path.read_text(encoding="utf-8")
    from payerlens.plans import benefits_sql, drug_review_sql, formulary_sql, quality_sql, search_sql, statement_sql

    for module in (quality_sql, formulary_sql, drug_review_sql, benefits_sql, search_sql, statement_sql):
        sql = getattr(module, name.upper(), None)
        if sql is not None:
            return sql
    return None
