"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "purchase_orders",
    "order_lines",
    "buyers",
    "state_zones",
    "order_status_feed",
    "buyer_contacts",
    "order_reviews",
    "products",
)


class DuckTables:
    """A DuckDB connection with each Parquet table of a folder registered as a view."""

    def __init__(self, data_dir: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for name in TABLE_NAMES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> tuple[list[str], list[tuple]]:
        cur = self.con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, duck: DuckTables, sql: str, float_tol: float = 1e-9) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck.rows(sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = sorted(tuple(_norm(v) for v in r) for r in s_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, float_tol)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x, y, tol):
    for u, v in zip(x, y):
        if u[0] == 1 and v[0] == 1:
            if not math.isclose(u[1], v[1], rel_tol=tol, abs_tol=tol):
                return False
        elif u != v:
            return False
    return True
