"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

from ledgerline.sources.tables import RAW_TABLE_NAMES


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLE_NAMES:
        path = Path(root) / f"{name}.parquet"
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[4] == "-" else str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (bool, int, float)):
            key.append((1, round(float(v), 4)))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _close(a, b, rel: float, absolute: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, absolute: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two results as a list of messages (empty when equal)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(duck_pdf)}")
    cols = list(spark_pdf.columns)
    a = sorted(_rows(spark_pdf, cols), key=_sort_key)
    b = sorted(_rows(duck_pdf, cols), key=_sort_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, absolute) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {ra}\n  duck  {rb}")
            if len(problems) >= limit:
                break
    return problems
