"""Shared test helpers: build small sales tables and compare results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from mizan.plans import shop_sql

SALES_TYPES = {
    "order_id": "string", "order_ts": "timestamp", "customer_id": "string", "customer_name": "string",
    "product": "string", "category": "string", "quantity": "decimal(18,4)", "unit_price": "decimal(18,4)",
    "total": "decimal(18,4)", "region": "string", "order_status": "string", "payment_method": "string",
    "refund_reason": "string", "traffic_source": "string", "campaign": "string",
    "ad_spend": "decimal(18,4)", "stock": "decimal(18,4)", "row_seq": "int",
}


def sales_frame(spark, columns: list[str], rows: list[tuple]):
    """A canonical sales DataFrame with the given columns."""
    schema = ", ".join(f"{c} {SALES_TYPES[c]}" for c in columns)
    conv = []
    for r in rows:
        conv.append(tuple(Decimal(str(v)) if SALES_TYPES[c].startswith("decimal") and v is not None else v
                          for c, v in zip(columns, r)))
    return spark.createDataFrame(conv, schema)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return str(v)[:19]
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM '{tables_dir}/order_lines.parquet'")
    return rows_of(con.execute(sql).fetchall())


ORACLE_NAMES = sorted(n[:-4].lower() for n in dir(shop_sql) if n.endswith("_SQL"))
