"""Running reference SQL in DuckDB over the Parquet tables, and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "customers", "products",
          "sellers", "category_translation", "geolocation")


def duckdb_rows(folder: str, sql: str, given: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` over the tables in ``folder`` and the ``given`` Parquet folders."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (given or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("v", v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, given: dict[str, str] | None = None) -> None:
    assert_rows(spark_df, *duckdb_rows(folder, sql, given))


def assert_close_rows(spark_df, folder: str, sql: str, given: dict[str, str] | None = None, digits: int = 9) -> None:
    """As :func:`assert_same_rows`, with numbers rounded to ``digits`` significant ones, for unrounded means."""
    columns, expected = duckdb_rows(folder, sql, given)
    short = lambda v: float(f"{float(v):.{digits}g}") if isinstance(v, (int, float, decimal.Decimal)) else v
    rows = [normalized([short(v) for v in row] for row in part) for part in (spark_df.collect(), expected)]
    assert spark_df.columns == columns and rows[0] == rows[1], (list((rows[0] - rows[1]))[:3], list((rows[1] - rows[0]))[:3])


def assert_same_frames(spark_df, expected_df) -> None:
    assert_rows(spark_df, expected_df.columns, [tuple(r) for r in expected_df.collect()])


def assert_rows(spark_df, cols: list[str], expected: list[tuple]) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
