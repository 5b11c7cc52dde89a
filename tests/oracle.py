"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``{name}.parquet`` of the folder."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def assert_same_rows(spark_rows, duck_rows, columns=None, rel=1e-9):
    """Rows equal as bags, doubles within ``rel`` relative tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"widths differ: {ra} vs {rb}"
        for i, (x, y) in enumerate(zip(ra, rb)):
            name = columns[i] if columns else i
            assert _close(x, y, rel=rel), f"column {name}: spark {x!r} vs sql {y!r}\n{ra}\n{rb}"


def check_against_sql(df, sql: str, tables_dir: str, rel: float = 1e-9):
    """Run ``sql`` on DuckDB over ``tables_dir`` and compare with ``df``."""
    con = duck(tables_dir)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert duck_cols == df.columns, f"columns differ:\nspark {df.columns}\nsql   {duck_cols}"
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows, df.columns, rel=rel)
