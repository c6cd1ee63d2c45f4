"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    result = con.execute(sql)
    cols = [c[0] for c in result.description]
    return cols, [tuple(normalize(v) for v in r) for r in result.fetchall()]


def assert_same(df, sql: str, tables_dir: str) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == cols
    got = rows_of(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


def assert_same_multiset(df, sql: str, tables_dir: str, scratch: str) -> None:
    """As :func:`assert_same`, for large results, compared inside DuckDB.

    Spark writes its result to Parquet under ``scratch``; DuckDB then checks
    that neither side has a row (counted with multiplicity) the other lacks.
    """
    out = f"{scratch}/result.parquet"
    df.write.parquet(out)
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    expected_cols = [c[0] for c in con.execute("SELECT * FROM expected LIMIT 0").description]
    assert df.columns == expected_cols
    cols = ", ".join(f'"{c}"' for c in expected_cols)

    def count(query: str) -> int:
        return con.execute(f"SELECT count(*) FROM ({query})").fetchall()[0][0]

    n_extra = count(f"SELECT {cols} FROM got EXCEPT ALL SELECT {cols} FROM expected")
    n_missing = count(f"SELECT {cols} FROM expected EXCEPT ALL SELECT {cols} FROM got")
    total = count("SELECT * FROM got")
    assert (n_extra, n_missing) == (0, 0), f"{n_extra} extra and {n_missing} missing rows of {total}"
