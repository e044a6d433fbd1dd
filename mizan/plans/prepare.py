"""Conform a raw export to the canonical ``sales`` table and clean it.

``sales`` has one row per order line whose order date parses, with these
columns when their role was bound:

``order_id, order_ts TIMESTAMP, customer_id, customer_name, product,
category, quantity DECIMAL(18,4), unit_price DECIMAL(18,4), total
DECIMAL(18,4), region, order_status, payment_method, discount_amount
DECIMAL(18,4), refund_reason, traffic_source, campaign, ad_spend
DECIMAL(18,4), stock DECIMAL(18,4)``, plus the export's bookkeeping columns
``file_name, line_no, landed_at`` and ``row_seq``, the line's position in
file order (landed_at, file_name, line_no) used for "first" and "last" line.

Everything here is one projection and one filter, so Catalyst fuses it with
the scan and the operator's partial aggregation, and prunes the columns an
operator never reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions import parsing
from mizan.functions.roles import (CANONICAL_ORDER, CORE_ORDER, MEASURE_ROLES, NULLABLE_NUMBER_ROLES,
                                   RoleMapping, detect_roles)

BOOKKEEPING = ("file_name", "line_no", "landed_at")

# Canonical column name per role; the rest keep the role's name.
COLUMN_OF_ROLE = {"date": "order_ts"}


class MissingRoleError(ValueError):
    """An operator needs a role the input does not have."""


def column_of(role: str) -> str:
    return COLUMN_OF_ROLE.get(role, role)


def bind_roles(raw: DataFrame, overrides: dict[str, str] | None = None) -> RoleMapping:
    """Bind roles from the raw table's headers (schema only, no job)."""
    ignore = tuple(c for c in BOOKKEEPING if c in raw.columns)
    return detect_roles(raw.columns, overrides=overrides, ignore=ignore)


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def bind_roles_by_content(raw: DataFrame) -> RoleMapping:
    """Bind roles by header, and by content where headers give no date or no amount.

    The date is then the first column left in which most rows are order dates,
    and the total the first one left whose values are all plain numbers with a
    positive mean. All columns left are profiled in one pass over the table;
    tables with clear headers are not read at all.
    """
    mapping = bind_roles(raw)
    wanted = {"date"} - set(mapping.columns)
    if "total" not in mapping and "unit_price" not in mapping:
        wanted.add("total")
    core = {mapping.get(role) for role in CORE_ORDER}
    left = [c for c in raw.columns if c not in core and c not in BOOKKEEPING]
    if not wanted or not left:
        return mapping
    facts = []
    for i, name in enumerate(left):
        value = parsing.null_token(_q(name).cast("string"))
        facts += [(F.count_if(parsing.is_order_date(value)) > F.count(F.lit(1)) / 2).alias(f"date{i}"),
                  ((F.count(value) > 0) & (F.count(value) == F.count(parsing.plain_decimal(value)))).alias(f"number{i}"),
                  (F.avg(parsing.plain_decimal(value)) > 0).alias(f"positive{i}")]
    seen = raw.agg(*facts).first()
    chosen: dict[str, str] = {}
    if "date" in wanted:
        chosen |= next(({"date": c} for i, c in enumerate(left) if seen[f"date{i}"]), {})
    if "total" in wanted:
        chosen |= next(({"total": c} for i, c in enumerate(left)
                        if c not in chosen.values() and seen[f"number{i}"] and seen[f"positive{i}"]), {})
    return bind_roles(raw, chosen)


def conform(raw: DataFrame, mapping: RoleMapping | None = None) -> DataFrame:
    """Rename bound columns to their roles; text stays text.

    With no customer id the customer name is the customer key. With no total
    but a unit price and a quantity, ``total`` is derived later from them.
    """
    mapping = mapping or bind_roles(raw)
    cols = []
    for role in CANONICAL_ORDER:
        header = mapping.get(role)
        if header is not None:
            cols.append(_q(header).cast("string").alias(role))
    if "customer_id" not in mapping and "customer_name" in mapping:
        cols.append(_q(mapping.get("customer_name")).cast("string").alias("customer_id"))
    cols += [_q(c) for c in BOOKKEEPING if c in raw.columns and c not in mapping.columns.values()]
    return raw.select(*cols)


def typed_columns(conformed: DataFrame, derive_total: bool | None = None) -> list[Column]:
    """Typed canonical columns for a conformed table (no rows dropped)."""
    present = set(conformed.columns)
    if derive_total is None:
        derive_total = "total" not in present and {"unit_price", "quantity"} <= present
    out: list[Column] = []
    for role in CANONICAL_ORDER:
        name = column_of(role)
        if role == "date" and "date" in present:
            out.append(parsing.order_timestamp("date").alias(name))
        elif role == "total" and role not in present and derive_total:
            # A line total derived from price and quantity; a bad operand gives 0.
            product = parsing.plain_decimal("unit_price") * parsing.plain_decimal("quantity")
            out.append(F.coalesce(product.cast(parsing.MONEY), F.lit(0).cast(parsing.MONEY)).alias(name))
        elif role not in present:
            continue
        elif role in MEASURE_ROLES:
            out.append(parsing.measure(role).alias(name))
        elif role in NULLABLE_NUMBER_ROLES:
            out.append(parsing.plain_decimal(role).alias(name))
        else:
            out.append(F.col(role).alias(name))
    for c in BOOKKEEPING:
        if c == "landed_at" and c in present:
            # Exports store landing time without a zone; read it as UTC.
            out.append(F.col(c).cast("timestamp").alias(c))
        elif c in present:
            out.append(F.col(c))
    if set(BOOKKEEPING) <= present:
        out.append(F.struct(F.col("landed_at").cast("timestamp").alias("landed_at"),
                            "file_name", "line_no").alias("row_seq"))
    return out


def clean(conformed: DataFrame, derive_total: bool | None = None) -> DataFrame:
    """Type the conformed columns and drop lines whose order date fails."""
    typed = conformed.select(*typed_columns(conformed, derive_total))
    if "order_ts" in typed.columns:
        typed = typed.where(F.col("order_ts").isNotNull())
    return typed


def prepare_sales(raw: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Raw export to the canonical, cleaned ``sales`` table."""
    mapping = bind_roles(raw, overrides)
    return clean(conform(raw, mapping), mapping.derive_total)


def require(sales: DataFrame, *roles: str) -> None:
    """Raise :class:`MissingRoleError` naming any missing role."""
    missing = [r for r in roles if column_of(r) not in sales.columns]
    if missing:
        raise MissingRoleError(f"input has no column for role(s): {', '.join(missing)}")


def has(sales: DataFrame, *roles: str) -> bool:
    return all(column_of(r) in sales.columns for r in roles)


def line_dates(raw: DataFrame, mapping: RoleMapping | None = None) -> DataFrame:
    """Per export line (``file_name``, ``line_no``): the parsed order time
    and whether the line is kept. Re-landed copies of a line (same file and
    line number) give one row."""
    mapping = mapping or bind_roles(raw)
    lines = raw.select("file_name", "line_no", _q(mapping.get("date")).cast("string").alias("date")).distinct()
    ts = parsing.order_timestamp("date")
    return lines.select("file_name", "line_no", ts.alias("order_ts"), ts.isNotNull().alias("kept"))


def line_measures(raw: DataFrame, mapping: RoleMapping | None = None) -> DataFrame:
    """Per export line: the measures as numbers (plain signed decimals,
    else 0) and the unit price (null when it does not parse), whatever the
    line's date. Re-landed copies of a line give one row."""
    mapping = mapping or bind_roles(raw)
    texts = [_q(mapping.get(r)).cast("string").alias(r)
             for r in ("quantity", "total", "discount_amount", "ad_spend", "unit_price")]
    lines = raw.select("file_name", "line_no", *texts).distinct()
    return lines.select("file_name", "line_no",
                        *[parsing.measure(r).alias(r) for r in ("quantity", "total", "discount_amount", "ad_spend")],
                        parsing.plain_decimal("unit_price").alias("unit_price"))
