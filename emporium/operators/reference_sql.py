"""DuckDB SQL that states what each warehouse query returns.

Each query has its own ``sql/<name>.sql`` body.  Bodies read the staged,
intermediate and mart layers defined once in ``sql/warehouse_layers.sql``
over the nine raw tables, so any single-node SQL engine holding the raw
tables as views can recompute a query independently of Spark.  The tests
use it to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "warehouse_layers")


def reference_sql(name: str) -> str:
    """The complete SQL text of query ``name``: the shared layers, then its body."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    layers = (SQL_DIR / "warehouse_layers.sql").read_text()
    lines = [line for line in body.splitlines() if not line.startswith("--")]
    body = "\n".join(lines).strip()
    # A body starts either with more CTEs (", name AS (...)") or with SELECT.
    return f"WITH\n{layers}\n{body}"
