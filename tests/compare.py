"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ("action_log", "beacon_posts", "shop_user", "user_extend", "category_code", "goods_info",
          "user_order", "order_item", "order_delivery", "user_addr", "payment_flow", "video_info", "gift_record", "documents",
          "labels", "benchmark")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


JSON_COLUMNS = ("line",)


def _canonical_json(text):
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)
    except ValueError:
        return text


def _rows(raw_rows, names) -> list[tuple]:
    json_at = {i for i, n in enumerate(names) if n in JSON_COLUMNS}
    out = []
    for r in raw_rows:
        out.append(tuple(_norm(_canonical_json(x) if i in json_at else x) for i, x in enumerate(r)))
    return sorted(out, key=_key)


def rows_of_spark(df) -> list[tuple]:
    return _rows(df.collect(), df.columns)


def rows_of_duck(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    return _rows(cur.fetchall(), names)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    if [c[0] for c in cols] != list(spark_df.columns):
        return f"columns {spark_df.columns} != {[c[0] for c in cols]}"
    if got == want:
        return None
    g, w = set(got), set(want)
    extra = [r for r in got if r not in w][:limit]
    missing = [r for r in want if r not in g][:limit]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"
