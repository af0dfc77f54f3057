"""Reference SQL for the warehouse's queries, written independently for DuckDB.

``layers.sql`` defines silver and gold as common table expressions over the
pull tables registered as views under their own names; each
``<query>.sql`` is the final SELECT of one query over those layers.  The
SQL restates what each query returns, so tests can compare the Spark plans
against it on small tables.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "reelhouse.operators.sql"


def _read(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(name).read_text()


def query_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(SQL_PACKAGE).iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of one query: the shared layers, then its final SELECT."""
    return "WITH " + _read("layers.sql").strip() + "\n" + _read(f"{name}.sql")


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in query_names()}
