"""Helpers for tests: run reference SQL on DuckDB over the source tables and compare result sets."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = ["jurisdictions", "admissions", "agency_lines", "agency_staff", "report_rows", "arrest_payloads",
                 "survey_payloads", "mortality_payloads", "prison_history", "seats", "governors", "elections"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every source table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _plain(v):
    """Lists as tuples, NumPy scalars as Python values and decimals as floats."""
    if isinstance(v, (list, tuple)):
        return tuple(map(_plain, v))
    if isinstance(v, Decimal):
        return float(v)
    return v.item() if hasattr(v, "item") else v


def _same(a, b, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tolerance) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
    return a == b


def diff(spark_rows, sql_rows, tolerance: float = 1e-6, limit: int = 5) -> list[str]:
    """Up to ``limit`` rows of each side without a partner on the other; repeated rows need as many partners."""
    def exact(row):
        return tuple("" if isinstance(v, (float, tuple)) else v for v in row)

    open_rows: dict[tuple, list[tuple]] = {}
    for row in map(_plain, map(tuple, sql_rows)):
        open_rows.setdefault(exact(row), []).append(row)
    only_spark = []
    for row in map(_plain, map(tuple, spark_rows)):
        partners = open_rows.get(exact(row), [])
        at = next((i for i, other in enumerate(partners) if _same(row, other, tolerance)), None)
        if at is None:
            only_spark.append(row)
        else:
            partners.pop(at)
    only_sql = [row for rows in open_rows.values() for row in rows]
    return [f"spark only: {r}" for r in only_spark[:limit]] + [f"sql only: {r}" for r in only_sql[:limit]]
