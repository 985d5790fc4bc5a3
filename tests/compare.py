"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_with_feeds(folder: str, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(spark_df, con, sql: str) -> None:
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"row counts differ: Spark {len(got)}, SQL {len(want)}"
    groups_got = _by_exact_part(got)
    groups_want = _by_exact_part(want)
    assert groups_got.keys() == groups_want.keys(), _diff(groups_got, groups_want)
    for key, rows in groups_got.items():
        other = groups_want[key]
        assert len(rows) == len(other), (key, rows, other)
        for a, b in zip(sorted(rows, key=_float_key), sorted(other, key=_float_key)):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9), (key, a, b)
                else:
                    assert x == y, (key, a, b)


def _float_key(row):
    return tuple((v is None, v if isinstance(v, float) else 0.0) for v in row if isinstance(v, float) or v is None)


def _by_exact_part(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[tuple(v for v in r if not isinstance(v, float))].append(r)
    return out


def _diff(a, b):
    only_a = [k for k in a if k not in b][:5]
    only_b = [k for k in b if k not in a][:5]
    return f"only in Spark: {only_a}; only in SQL: {only_b}"
