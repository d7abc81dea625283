"""Compare a Spark result with DuckDB SQL over the same input tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["ticks", "daily_quotes", "instruments", "holidays", "order_ledger", "notifications", "receipts", "param_sets",
          "settlement_notices"]


def run_duckdb(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in r)
    return sorted(out, key=key)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) > 10 and len(str(b)) > 10 else str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    """Differences between the Spark frame and the expected rows (empty when equal)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"columns missing from expected: {missing}"]
    g, e = _rows(got, cols), _rows(expected, cols)
    if len(g) != len(e):
        return [f"row count {len(g)} != {len(e)}"]
    problems = []
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, rg, re_):
            if not _close(a, b):
                problems.append(f"row {i} col {c}: {a!r} != {b!r}")
                break
        if len(problems) > 5:
            break
    return problems
