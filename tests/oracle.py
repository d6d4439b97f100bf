"""Compare a Spark result with the same result restated in DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def normalized_rows(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, sql: str, folder: str, places: int = 6) -> None:
    cols = df.columns
    got = normalized_rows([tuple(r[c] for c in cols) for r in df.collect()], places)
    con = duckdb_over(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = normalized_rows(want_rows, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row: spark {g} vs sql {w}"
