"""Comparing a Spark result with a DuckDB reference query over the same
landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["schedule_docs", "shot_rows", "game_logs", "team_rosters", "injury_pages", "missed_game_labels"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def compare(spark_df, con, sql: str, columns: list[str] | None = None, ordered: bool = False,
            rel_tol: float = 1e-6) -> None:
    """Assert the Spark DataFrame equals the reference query's rows
    (as a multiset unless ``ordered``), floats within a relative tolerance."""
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(r[i] for i in idx) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: _key([_norm(v) for v in r]))
        want = sorted(want, key=lambda r: _key([_norm(v) for v in r]))
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float) or (b is not None and not isinstance(b, (int, str, bool, dt.date))):
                if a is None or b is None:
                    assert a is None and b is None, f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"
                    continue
                fa, fb = float(a), float(b)
                if math.isnan(fa) or math.isnan(fb):
                    assert math.isnan(fa) and math.isnan(fb), f"row {i} column {c}: {a!r} != {b!r}"
                    continue
                assert math.isclose(fa, fb, rel_tol=rel_tol, abs_tol=1e-9), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"
            else:
                aa = a.replace(tzinfo=None) if isinstance(a, dt.datetime) else a
                bb = b.replace(tzinfo=None) if isinstance(b, dt.datetime) else b
                assert aa == bb, f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"
