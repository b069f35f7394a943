"""Independent SQL statements of query results, for checking the Spark jobs.

Each ``<query>.sql`` file beside the code states, in plain SQL over the stored
tables (one view per table name), what the job of the same name returns.
They are run with DuckDB in the tests; nothing in the engine depends on them.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


# Queries whose results hold records (structs); engines render those differently,
# so they are compared only through :func:`normalize`.
RECORD_VALUED = frozenset({"latest_details", "latest_provider_credits"})


def plain_statements() -> dict[str, str]:
    """The statements whose results hold only scalars and lists of scalars."""
    return {name: sql for name, sql in statements().items() if name not in RECORD_VALUED}


def normalize(value, places: int = 9):
    """A comparable form of a result value from Spark or DuckDB."""
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, int):
        return round(float(value), places) if abs(value) < 2**53 else value
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    return value


def normalize_rows(rows, places: int = 9) -> list:
    """Rows as sorted tuples of normalized values (order-insensitive comparison)."""
    out = [tuple(normalize(v, places) for v in (r.asDict(recursive=True).values() if hasattr(r, "asDict") else r)) for r in rows]
    return sorted(out, key=repr)


def run_duckdb(sql: str, tables_dir: str, names) -> tuple[list[str], list]:
    """Run ``sql`` with one DuckDB view per stored table; return column names and rows."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        if Path(path).exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()
