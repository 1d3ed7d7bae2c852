"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def compared_before_shuffle(df, capsys) -> bool:
    """Whether the plan aggregates rows between the scan and the first shuffle."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan, plan
    return "Aggregate" in plan.rsplit("Exchange", 1)[1]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, ordered: bool = False):
    """Same multiset of rows (or same sequence when ``ordered``)."""
    if ordered:
        got = [norm(tuple(r)) for r in df.collect()]
        want = [norm(tuple(r)) for r in con.execute(sql).fetchall()]
    else:
        got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
